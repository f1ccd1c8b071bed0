"""Brute-force reference implementations for computing expected job output.

Only word lists are shared with the library. Each job has a method of the same name on `Expected`
that returns its rows as tuples.
"""

import difflib
import itertools
import math
import re
import statistics
from collections import Counter, defaultdict
from datetime import date
from functools import cache

import pyarrow.parquet as pq

from doorstep.functions.cleaning import LEGAL_FORMS
from doorstep.rules import SUB_REGIONS
from doorstep.sources.schemas import TABLE_SCHEMAS

RUN_DATE = date(2024, 1, 15)
TIERS = {"Match_95_and_Above": 95, "Match_90_to_94": 90, "Match_85_to_89": 85}
STATE_TO_REGION = {
    state: name for name, states in SUB_REGIONS.items() for state in states
}


@cache
def score(a, b):
    """Return 200 * longest common subsequence length / total length, using dynamic programming."""
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(prev_row[j + 1], row[j]))
    return 200 * row[-1] / (len(a) + len(b)) if a or b else 100.0


@cache
def _character_multiset(text):
    return frozenset(
        (char, n) for char, count in Counter(text).items() for n in range(count)
    )


def meets_cutoff(a, b, cutoff):
    """Return whether both strings are non-empty and score at least `cutoff`.

    The character overlap prefilter is only an optimization.
    """
    passes_prefilter = 200 * len(
        _character_multiset(a) & _character_multiset(b)
    ) >= cutoff * (len(a) + len(b))
    return bool(a and b) and passes_prefilter and score(a, b) >= cutoff


def pieces(a, b):
    opcodes = difflib.SequenceMatcher(None, a, b, autojunk=False).get_opcodes()
    return [(tag == "equal", a[i:j], b[k:m]) for tag, i, j, k, m in opcodes]


def classify_difference(a, b):
    changed_chars = "".join(x + y for is_equal, x, y in pieces(a, b) if not is_equal)
    if any(char.isdigit() for char in changed_chars):
        return "Numerical"
    labels = [
        "No Difference",
        "1 Letter Off",
        "2 Letters Off",
        "3 Letters Off",
        ">3 Letters Off",
    ]
    return labels[min(len(changed_chars), 4)]


def differences(a, b):
    diff_tokens = []
    for is_equal, x, y in pieces(a, b):
        diff_tokens += (
            x
            if is_equal
            else [f"[{char}]" for char in (y + x if len(y) < len(x) else x + y)]
        )
    return " ".join(diff_tokens)


def get_match_tier(similarity):
    return next(
        (name for name, min_score in TIERS.items() if similarity >= min_score), None
    )


def pad_zip(text):
    text = text or ""
    return (
        str(int(text)).zfill(5)
        if text.isascii() and text.isdigit() and int(text) >= 100
        else text
    )


def extract_zip5(text):
    match = re.search(r"\b\d{5}\b", text)
    return match[0] if match else ""


def clean_key(text):
    return (text or "").strip().upper() or None


def normalize_text(text):
    return (text or "").strip().lower()


def normalize_for_collation(text):
    return text and text.rstrip(" ").lower()


def is_excluded_code(code):
    return "SH07" in code or "SH09" in code


def get_region(state):
    return STATE_TO_REGION.get((state or "").rstrip(" ").upper(), "The Bayou")


def words(text):
    lowered = (text or "").lower()
    return "".join(c if c.isalpha() or c.isdecimal() else " " for c in lowered).split()


def normalize_practice_name(record):
    name_words = words((record.site_name or "").replace(".", ""))
    return " ".join(word for word in name_words if word not in LEGAL_FORMS)


def soundex(name):
    """Return the American Soundex of a lowercase name, or the name if it doesn't start with a-z."""
    if not re.match("[a-z]", name):
        return name
    letter_groups = ["bfpv", "cgjkqsxz", "dt", "l", "mn", "r"]
    letter_to_code = {
        letter: str(number)
        for number, group in enumerate(letter_groups, 1)
        for letter in group
    }
    codes = [
        letter_to_code.get(c, "") for i, c in enumerate(name) if i == 0 or c not in "hw"
    ]
    return (
        name[0] + "".join([code for code, _ in itertools.groupby(codes)][1:]) + "000"
    )[:4]


def phone(contact):
    digits = re.findall("[0-9]", contact.phone or "")[:10]
    return "".join(digits) if len(digits) == 10 and len(set(digits)) > 1 else None


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def components(nodes, groups):
    """Map each node to its connected component, treating the nodes in each group as connected."""
    component_by_node = {node: {node} for node in nodes}
    for group in groups:
        merged = set().union(*(component_by_node[node] for node in group))
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def is_open(outreach):
    open_statuses = ("unscheduled", "pnp released", "escalated")
    return (
        outreach.linked_site_id is None
        and normalize_for_collation(outreach.status) in open_statuses
    )


def is_countable_note(note):
    return normalize_for_collation(note.note_type) not in (None, "114", "115", "116")
