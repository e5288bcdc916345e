"""Business constants, report labels and default job options."""

from datetime import date
from decimal import Decimal

# Billing system codes and sentinel values.
INVALID_STATUS = -1
SUCCESS_STATUS = 2
AFFILIATE_FLAG = 1
PLACEHOLDER_PRODUCTS = ("###TEMP###",)
BILLING_DAYS = 7

# Labels in the published report; dashboards filter on these exact values.
AFFILIATE = "Affiliate"
WEBMASTER = "Webmaster"
UNKNOWN = "unknown"
ALL_SOURCES = "source"
INTERIOR_GAP_NOTE = "backfill same cohort"
TRAILING_GAP_NOTE = "backfill old cohort"

# Cohort ages at which the report snapshots its running totals.
MILESTONE_AGES = (1, 2, 3, 4)

# Default job options: the extract date, the revenue per successful charge, and the campaign
# reported at daily grain.
AS_OF = date(2015, 10, 28)
PRICE = Decimal("2.4")
DAILY_PRODUCTS = ("moon_tips",)
DAILY_SOURCES = ("adlorvix", "banqueli", "popzendra", "mobrukia")
