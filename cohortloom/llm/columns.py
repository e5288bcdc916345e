"""Text column expressions shared by multiple operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"


def text_or_empty(name: str = "text") -> Column:
    """Return column `name` as a string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def replace_chars(text: Column, characters: str, replacement: str = "") -> Column:
    """Replace each of `characters` in `text`. Faster than a regex for a small set of characters.

    Checking for a character is cheaper than replacing it, and an empty search string is a no-op.
    """
    result = text
    for character in characters:
        search = F.when(text.contains(character), character).otherwise("")
        result = F.replace(result, search, F.lit(replacement))
    return result


def words(text: Column) -> Column:
    """Split `text` on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(
        F.split(replace_chars(text, WHITE_SPACE.strip(" "), " "), " "), ""
    )


def word_count(text: Column) -> Column:
    """Count the words in `text`, as tokenized by `words`."""
    return F.size(words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than once per array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
