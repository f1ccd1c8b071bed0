"""Cleaning and labelling rules shared by all jobs, implemented as native Column expressions."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.rules import Rules

# Unicode whitespace, including non-breaking spaces and the four ASCII separator control characters.
WHITESPACE = "".join(chr(code) for code in range(0x3001) if chr(code).isspace())

# Legal entity designators, which don't help to identify a practice by name.
LEGAL_FORMS = ("llc", "llp", "pllc", "pc", "pa", "inc", "ltd")


def strip_space(text: Column | str) -> Column:
    """Strip leading and trailing whitespace; `trim` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def clean_key(key: Column | str) -> Column:
    """Strip and upper-case a site key for matching, returning null if it is blank."""
    return F.nullif(F.upper(strip_space(key)), F.lit(""))


def clean_site_address(
    line1: Column | str, line2: Column | str, rules: Rules
) -> Column:
    """Normalise a manually entered address: join both lines, strip and lower-case.

    Internal whitespace and punctuation are preserved as entered, as on the worklist.
    """
    return F.lower(strip_space(F.concat_ws(rules.line_separator, line1, line2)))


def clean_directory_address(line1: Column | str, line2: Column | str) -> Column:
    """Normalise a directory address: join both lines, collapse whitespace and lower-case."""
    joined = F.concat_ws(" ", line1, line2)
    return F.lower(F.trim(F.regexp_replace(joined, f"[{WHITESPACE}]+", " ")))


def words(text: Column | str) -> Column:
    """Split text into lower-case alphanumeric tokens, in order. Null gives an empty array."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{Nd}]+"), 0)


def clean_practice_name(name: Column | str) -> Column:
    """Normalise a practice name to lower-case words, dropping legal forms such as P.C."""
    name_words = words(F.replace(name, F.lit(".")))
    return F.array_join(
        F.filter(name_words, lambda word: ~word.isin(*LEGAL_FORMS)), " "
    )


def extract_house_and_unit_numbers(address: Column | str) -> Column:
    """Extract house and unit numbers: "12b oak st suite c" gives "12b c".

    Matches each number with its optional letter suffix, and a standalone letter at the end.
    """
    identifiers = F.regexp_extract_all(
        address, F.lit(r"[0-9]+(?:[a-z]\b)?|\b[a-z]\z"), 0
    )
    return F.array_join(identifiers, " ")


def pad_zip(zip_text: Column | str) -> Column:
    """Restore the leading zeros that a spreadsheet drops: 501 becomes 00501, null becomes ''.

    Only integers of 100 or more are padded. Anything else can't be a ZIP that lost its zeros
    and is left unchanged for manual review.
    """
    text = F.coalesce(zip_text, F.lit(""))
    number = F.regexp_extract(text, r"\A0*([1-9][0-9]{2,})\z", 1)
    padded = F.lpad(number, F.greatest(F.length(number), F.lit(5)), "0")
    return F.when(number == "", text).otherwise(padded)


def extract_zip5(zip_code: Column | str) -> Column:
    """Extract the first standalone five-digit group, as in 02134-1234, or '' if there is none."""
    zip5_pattern = r"(?:\A|[^\p{L}\p{N}_])(\p{Nd}{5})(?![\p{L}\p{N}_])"
    return F.coalesce(F.regexp_extract(zip_code, zip5_pattern, 1), F.lit(""))


def clean_phone_number(phone: Column | str) -> Column:
    """The first ten digits of a phone; null if it has fewer, or is a filler like 000-000-0000."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.nullif(F.regexp_extract(digits, r"\A(?!(.)\1{9}).{10}", 0), F.lit(""))


def lookup_sub_region(state: Column | str, rules: Rules) -> Column:
    """Look up a state's sub-region, ignoring case and trailing spaces; null if unmapped."""
    by_state = {
        code.upper(): name
        for name, codes in rules.sub_regions.items()
        for code in codes
    }
    lookup = F.map_from_arrays(F.lit(list(by_state)), F.lit(list(by_state.values())))
    return F.try_element_at(lookup.cast("map<string,string>"), F.upper(F.rtrim(state)))


def sub_region_or_default(state: Column | str, rules: Rules) -> Column:
    """Look up a state's sub-region, falling back to the default for null or unmapped states."""
    return F.coalesce(lookup_sub_region(state, rules), F.lit(rules.default_sub_region))


def regional_owner(region: Column | str, rules: Rules) -> Column:
    """Return the owner of a sub-region, or '' if it has none."""
    lookup = F.map_from_arrays(
        F.lit(list(rules.owners)), F.lit(list(rules.owners.values()))
    )
    owner = F.try_element_at(lookup.cast("map<string,string>"), strip_space(region))
    return F.coalesce(owner, F.lit(""))


def is_barred(handling_code: Column | str, rules: Rules) -> Column:
    """Check whether a handling code, or a list like SH01,SH09, excludes a site from matching."""
    has_barred_code = F.lit(False)
    for code in rules.barred_codes:
        has_barred_code = has_barred_code | F.contains(handling_code, F.lit(code))
    return F.coalesce(has_barred_code, F.lit(False))


def score_to_tier(score: Column, rules: Rules) -> Column:
    """Map an unrounded score to its confidence tier, or null if below the lowest cutoff."""
    return F.coalesce(
        *[F.when(score >= cutoff, tier) for tier, cutoff in rules.tiers.items()]
    )


def matches_glob(file_name: Column | str, pattern: str) -> Column:
    """Check whether the full file name matches a glob pattern. Only * is a wildcard."""
    regex = ".*".join(re.escape(part) for part in pattern.split("*"))
    return F.rlike(file_name, F.lit(rf"(?s)\A{regex}\z"))
