"""Column expressions for periods, cohort ages, revenue, rates, keys and labels."""
