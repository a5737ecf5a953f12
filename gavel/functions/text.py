"""Column expressions for reading result pages and ad text.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors; none needs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns that locate the three fields of a listing in result-page markup.
# A title is the text of a single-quoted alt attribute, up to the next quote.
TITLE_PATTERN = "alt='([^']*)"
# A bid count is a run of ASCII digits directly followed by " bid" ("1 bid",
# "3 bids", also "12 bidders"); "1,024 bids" yields "024". The search is for the
# literal " bid", which is fast, and looks back from there for the whole run; a
# search for digits would stop at every number in the links.
LONGEST_RUN = 1_000_000_000
BIDS_PATTERN = f" bid(?<=[0-9] bid)(?<=(?<![0-9])([0-9]{{1,{LONGEST_RUN}}}) bid)"
# A price is the run of ASCII digits right after "$</b>"; cents and anything
# after a thousands separator are cut ("1,250.00" yields "1").
PRICE_PATTERN = "\\$</b>([0-9]+)"

# A title and its section: what follows it up to the next "alt='" or the end of the page.
SECTION_PATTERN = "alt='([^']*)([^a]*+(?:a(?!lt=')[^a]*+)*+)"
# The same bid counts and prices with their thousands: "1,024 bids" yields "1,024", "1,250.00" yields "1,250".
WHOLE_BIDS_PATTERN = (
    f" bid(?<=[0-9] bid)(?<=(?<![0-9])(?<![0-9],)((?=[0-9])[0-9,]{{1,{LONGEST_RUN}}}) bid)"
)
WHOLE_PRICE_PATTERN = "\\$</b>([0-9]++(?:,[0-9]++)*+)"
# A title and its section up to the first link to an auction, and that auction's number.
LOT_PATTERN = "alt='[^']*+[^a/]*+(?:(?:a(?!lt=')|/(?!lot/[0-9]))[^a/]*+)*+(?:/lot/([0-9]++))?"

# Runs of characters that a normalised title drops: all but ASCII lower-case letters and the space.
NOT_TITLE_CHAR = "[^a-z ]++"

# An integer as typed: optional sign, then ASCII digits.
SIGNED_INTEGER = "^[+-]?[0-9]+$"
# White space around a typed value: space, tab, line breaks, form feed, vertical tab.
EDGE_SPACE = "^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_titles(html) -> Column:
    """Every single-quoted ``alt`` value of a page, in page order."""
    return F.regexp_extract_all(_col(html), F.lit(TITLE_PATTERN), 1)


def extract_bids(html) -> Column:
    """Every bid-count digit run of a page, in page order, as strings."""
    return F.regexp_extract_all(_col(html), F.lit(BIDS_PATTERN), 1)


def extract_prices(html) -> Column:
    """Every whole-dollar digit run after ``$</b>``, in page order, as strings."""
    return F.regexp_extract_all(_col(html), F.lit(PRICE_PATTERN), 1)


def extract_sections(html) -> Column:
    """What stands between the end of every title of a page and the next one, in page order."""
    return F.regexp_extract_all(_col(html), F.lit(SECTION_PATTERN), 2)


def extract_lots(html) -> Column:
    """The first auction number linked in the section of every title, in page order; empty without one."""
    return F.regexp_extract_all(_col(html), F.lit(LOT_PATTERN), 1)


def _without_commas(found: Column) -> Column:
    return F.transform(found, lambda number: F.replace(number, F.lit(","), F.lit("")).cast("long"))


def whole_bids(html) -> Column:
    """Every bid count of a page, in page order, as integers with their thousands."""
    return _without_commas(F.regexp_extract_all(_col(html), F.lit(WHOLE_BIDS_PATTERN), 1))


def whole_prices(html) -> Column:
    """Every price of a page, in page order, as integers with their thousands."""
    return _without_commas(F.regexp_extract_all(_col(html), F.lit(WHOLE_PRICE_PATTERN), 1))


def normalize_title(title) -> Column:
    """Lower-case, then delete every character but ``a-z`` and the space.

    Characters are deleted, not replaced, and spaces are kept as they are, so
    removing a word can leave a double space. A null title becomes empty.
    """
    return F.regexp_replace(F.lower(F.coalesce(_col(title), F.lit(""))), NOT_TITLE_CHAR, "")


def title_tokens(normalized_title) -> Column:
    """The words of a normalised title: maximal runs of letters, in order.

    Splitting at runs of spaces and dropping empty pieces gives the same words,
    since a normalised title holds only letters and spaces.
    """
    return F.regexp_extract_all(_col(normalized_title), F.lit("[a-z]+"), 0)


def digits_to_long(digits, what: str, key: Column | None = None) -> Column:
    """Convert a string of ASCII digits to a 64-bit integer, failing on overflow.

    The job fails rather than produce a null or a wrapped number.
    """
    value = _col(digits).try_cast("long")
    message = F.lit(f"{what} does not fit a 64-bit integer: ")
    detail = _col(digits) if key is None else F.concat(_col(digits), F.lit(" at "), key.cast("string"))
    return F.when(_col(digits).isNotNull() & value.isNull(), F.raise_error(F.concat(message, detail))).otherwise(
        value
    )


def parse_whole_dollars(price) -> Column:
    """An asking price typed as an integer, or null when it is not one.

    Surrounding white space is trimmed; an optional sign and ASCII digits are
    accepted when the value fits a 64-bit integer.
    """
    trimmed = F.regexp_replace(_col(price), EDGE_SPACE, "")
    return F.when(trimmed.rlike(SIGNED_INTEGER), trimmed.try_cast("long"))


def price_feature(price) -> Column:
    """The price slot of a feature vector: rounded to single precision."""
    return _col(price).cast("float").cast("double")
