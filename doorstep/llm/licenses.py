"""Detect license notices in documents by diagonal voting, using only built-in Spark functions.

The corpus is joined to the templates' word n-grams, and only the candidate positions are shuffled
and verified against the original words. Candidates join back to their row on a hash of its ID and
text, so null and duplicate IDs need no special handling.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.sources.storage import ensure_checkpoint_dir

# Broadcast limits for candidate positions and template words. Each takes under 100 bytes.
BROADCAST_PLACES = 500_000
MAX_BROADCAST_WORDS = 500_000


class LicenseTemplate(NamedTuple):
    """The text of a license notice and the minimum fraction of its words that must match.

    `required` lists the phrases that distinguish it from similar licenses and must match exactly.
    """

    label: str
    text: str
    min_score: float = 0.8
    required: tuple[str, ...] = ()


# Every non-alphanumeric ASCII character is a word delimiter.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_CASE = "abcdefghijklmnopqrstuvwxyz"

# Inserting or deleting one of these words reverses the meaning of a notice.
NEGATIONS = ("not", "no", "never", "cannot", "non")

# Phrases that name a license and must match exactly.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the mit license", 1.0),
    LicenseTemplate("apache-2", "apache license version 2", 1.0),
    LicenseTemplate("cc-by-nc", "cc by nc", 1.0),
)

# Full name and versions of each GNU license, keyed by label.
GNU_LICENSES = {
    "gpl": ("GNU General Public License", ("2", "3")),
    "lgpl": ("GNU Lesser General Public License", ("2.1", "3")),
    "agpl": ("GNU Affero General Public License", ("3",)),
}

# Additional license names, plus distinctive sentences from public licenses for fuzzy matching.
# Names must match exactly because versions of a license can differ by a single word.
NOTICES = (
    LicenseTemplate("all-rights-reserved", "all rights reserved", 1.0),
    LicenseTemplate("cc-by-sa", "cc by sa", 1.0),
    LicenseTemplate("cc-by-nd", "cc by nd", 1.0),
    LicenseTemplate("cc0", "cc0 1.0 universal", 1.0),
    *(
        LicenseTemplate(f"{label}-{version}", f"{name} version {version}", 1.0)
        for label, (name, versions) in GNU_LICENSES.items()
        for version in versions
    ),
    *(
        LicenseTemplate(
            label,
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {name} as published by the Free Software Foundation",
            required=(name,),
        )
        for label, (name, _) in GNU_LICENSES.items()
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
        required=("Apache", "2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        required=("permitted",),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        required=("with or without fee", "granted"),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        required=("granted",),
    ),
    LicenseTemplate(
        "mpl-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
        required=("Mozilla", "1.1"),
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        required=("Mozilla", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        required=("public domain",),
    ),
)


def _extract_words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER_CASE, LOWER_CASE)
    return F.regexp_extract_all(lowered, F.lit(LICENSE_WORD_PATTERN), 0)


def _join_padded_words(words: Column) -> Column:
    """Join and pad words with spaces so that substring checks match only whole words."""
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build the template DataFrame for `scan_licenses`, with zero-based IDs in `template`."""
    rows = [
        F.struct(
            F.lit(template_id).alias("template"),
            F.lit(template.label).alias("label"),
            F.lit(template.text).alias("text"),
            F.lit(float(template.min_score)).alias("min_score"),
            F.lit(list(template.required)).cast("array<string>").alias("required"),
        )
        for template_id, template in enumerate(templates)
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))


def _verify_spans(spans: DataFrame) -> DataFrame:
    """Trim each `region` to the span most similar to its template, and keep valid matches.

    The candidate span runs from `first` to `last`. Edits near its boundaries can cause voting to
    miss a few words, so each boundary in turn is tested at every offset within `max_edits`.
    """

    def encode_words(words_col: str) -> Column:
        # `levenshtein` operates on characters, so encode each template word as one character.
        word_ids = F.transform(
            words_col, lambda word: F.array_position("wording", word).cast("int")
        )
        return F.array_join(
            F.transform(word_ids, lambda n: F.format_string("%c", 0x10000 + n)), ""
        )

    def find_best_boundary(boundary_col: str) -> Column:
        def score_shift(shift: Column) -> Column:
            position = F.least(
                F.greatest(F.col(boundary_col) + shift, F.lit(0)), F.length("found")
            )
            bounds = {
                "first": F.col("first"),
                "last": F.col("last"),
                boundary_col: position,
            }
            candidate = F.substring(
                "found", bounds["first"] + 1, bounds["last"] - bounds["first"]
            )
            edit_distance = F.levenshtein(candidate, "wanted").alias("edits")
            return F.struct(
                edit_distance, F.abs(shift).alias("distance"), position.alias("place")
            )

        return F.array_min(
            F.transform(F.sequence(-F.col("max_edits"), "max_edits"), score_shift)
        )

    def count_negations(words: Column | str) -> Column:
        return F.size(F.filter(words, lambda word: word.isin(*NEGATIONS)))

    start, end = F.col("first"), F.col("last")
    trimmed = F.slice("region", start + 1, F.greatest(end - start, F.lit(0)))
    return (
        spans.withColumns(
            {"found": encode_words("region"), "wanted": encode_words("wording")}
        )
        .withColumn("first", find_best_boundary("first")["place"])
        .withColumn("best", find_best_boundary("last"))
        .withColumns({"last": F.col("best.place"), "edits": F.col("best.edits")})
        .checkpoint()
        .filter(F.col("edits") <= F.col("max_edits"))
        .filter(
            F.forall(
                "required", lambda phrase: _join_padded_words(trimmed).contains(phrase)
            )
        )
        .filter(count_negations(trimmed) == count_negations("wording"))
        .select(
            "row_key",
            (F.col("origin") + start).alias("start"),
            (F.col("origin") + end).alias("end"),
            "template",
            "label",
            (1 - F.col("edits") / F.size("wording")).alias("score"),
            (F.col("max_edits") > 0).alias("is_notice"),
        )
        .distinct()
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | DataFrame = BASE_PHRASES + NOTICES,
    ngram_size: int = 3,
    max_drift: int = 5,
) -> DataFrame:
    """Find license notices by diagonal voting and return `doc_id`, `n_words` and `matches` per row.

    Each n-gram of `ngram_size` words shared with a template votes for a diagonal: its document
    offset minus its template offset. A diagonal with all votes is a match by itself. Insertions and
    deletions shift the diagonal, so partial diagonals merge with neighbours within `max_drift` or
    the template's edit limit. The resulting span is verified by its word-level edit distance from
    the template. It must also contain the required phrases and the same number of negations. Among
    matches of fuzzy templates starting within `max_drift` of each other, the top scores are kept.

    Pass a large catalog as a DataFrame like `build_template_table`'s; it is broadcast only if small.

    Each match has word offsets `start` and `end` (exclusive), its `template` ID, the `label` and a
    `score` of 1 - edit distance / template word count. Matches are sorted by position.

    Returns one row per input row, including duplicates and null IDs, so empty input gives empty
    output. Null text is treated as empty, long text is not truncated, and other columns are ignored.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    if not isinstance(templates, DataFrame):
        templates = build_template_table(spark, templates)
    allowed_edits = F.floor(
        F.round((1 - F.col("min_score")) * F.size("wording"), 6)
    ).cast("int")
    required = F.transform(
        "required", lambda phrase: _join_padded_words(_extract_words(phrase))
    )
    catalog = (
        templates.withColumn("wording", _extract_words(F.col("text")))
        .withColumns(
            {"max_edits": allowed_edits, "required": F.coalesce(required, F.array())}
        )
        .select("template", "label", "wording", "max_edits", "required")
        .checkpoint()
    )
    min_words, total_words = catalog.agg(
        F.min(F.size("wording")), F.sum(F.size("wording"))
    ).first()
    if (min_words or 0) < ngram_size:
        raise ValueError(
            f"there must be templates, each of at least {ngram_size} words"
        )

    def broadcast_if_small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if total_words <= MAX_BROADCAST_WORDS else df

    window_hashes = F.transform(
        "words",
        lambda word, i: F.xxhash64(
            word, *(F.get("words", i + j) for j in range(1, ngram_size))
        ),
    )
    ngrams = F.slice(
        window_hashes, 1, F.greatest(F.size("words") - ngram_size + 1, F.lit(0))
    )
    template_cols = ["template", "length", "max_edits"]
    index = catalog.withColumns(
        {"words": F.col("wording"), "length": F.size("wording")}
    ).select(*template_cols, F.posexplode(ngrams).alias("offset", "gram"))
    row_key = F.xxhash64("doc_id", "text")
    words = _extract_words(F.col("text"))
    max_votes = F.col("length") - ngram_size + 1
    max_edits = F.col("max_edits")
    # With a non-outer generator, Spark would add a filter that computes the n-grams a second time.
    diagonals = (
        documents.select(row_key.alias("row_key"), words.alias("words"))
        .select("row_key", ngrams.alias("grams"))
        .select("row_key", F.posexplode_outer("grams").alias("place", "gram"))
        .join(broadcast_if_small(index), "gram")
        .groupBy(
            "row_key",
            *template_cols,
            (F.col("place") - F.col("offset")).alias("diagonal"),
        )
        .agg(F.collect_set("offset").alias("voters"))
        .withColumn("complete", F.size("voters") == max_votes)
        .filter(F.col("complete") | (max_edits > 0))
    )

    diagonal_window = Window.partitionBy("row_key", "template", "complete").orderBy(
        "diagonal"
    )
    drift = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    is_band_start = (
        F.col("complete")
        | drift.isNull()
        | (drift > F.greatest(max_edits, F.lit(max_drift)))
    )
    hits = (
        diagonals.withColumn("opens", is_band_start)
        .withColumn("band", F.count_if("opens").over(diagonal_window))
        .groupBy("row_key", *template_cols, "complete", "band")
        .agg(
            F.sum(F.size("voters")).alias("votes"),
            F.min_by("diagonal", F.struct(F.array_min("voters"), "diagonal")).alias(
                "entry"
            ),
            F.max_by("diagonal", F.struct(F.array_max("voters"), "diagonal")).alias(
                "exit"
            ),
        )
        # Each edit changes at most `ngram_size` n-grams, so a match needs at least this many votes.
        .filter(F.col("votes") >= max_votes - ngram_size * max_edits)
        .select(
            "row_key",
            F.greatest("entry", F.lit(0)).alias("start"),
            F.greatest(F.col("exit") + F.col("length"), "entry", F.lit(0)).alias("end"),
            "template",
            "max_edits",
        )
        .checkpoint()
    )
    hits_by_doc = hits.groupBy("row_key").agg(
        F.collect_list(F.struct("*")).alias("places")
    )
    if hits.count() <= BROADCAST_PLACES:
        hits_by_doc = F.broadcast(hits_by_doc)

    def extract_region(hit: Column) -> Column:
        region_start = F.greatest(hit.start - hit.max_edits, F.lit(0))
        region_end = F.least(hit.end + hit.max_edits, F.size("words"))
        # `slice` would copy the entire word array of a long text for every hit.
        region = F.transform(
            F.sequence(region_start, region_end - 1), lambda i: F.get("words", i)
        )
        return F.struct(
            hit.template.alias("template"),
            region_start.alias("origin"),
            (hit.start - region_start).alias("first"),
            (F.least(hit.end, region_end) - region_start).alias("last"),
            region.alias("region"),
        )

    docs_with_spans = (
        documents.select("doc_id", "text", row_key.alias("row_key"))
        .join(hits_by_doc, "row_key", "left")
        .select("doc_id", "row_key", "places", words.alias("words"))
        .select(
            "doc_id",
            "row_key",
            F.size("words").cast("long").alias("n_words"),
            F.transform("places", extract_region).alias("spans"),
        )
        .checkpoint()
    )
    spans = (
        docs_with_spans.select("row_key", F.inline("spans"))
        .distinct()
        .join(broadcast_if_small(catalog), "template")
    )
    match_window = Window.partitionBy("row_key", "is_notice").orderBy("start")
    best_score = F.max("score").over(match_window.rangeBetween(-max_drift, max_drift))
    match = F.struct("start", "end", "template", "label", "score")
    matches = (
        _verify_spans(spans)
        .withColumn("wins", ~F.col("is_notice") | (F.col("score") == best_score))
        .filter(F.col("wins"))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
        # Spark doesn't apply skew join optimization directly on top of an aggregation.
        .checkpoint()
    )
    return docs_with_spans.join(matches, "row_key", "left").select(
        "doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its detected licenses and the positions of base phrase matches.

    `score` is the document's highest match score, or 0 if it has no matches.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    base_matches = F.filter("matches", lambda match: match.template < len(BASE_PHRASES))
    return (
        scan_licenses(documents)
        .withColumn("base", base_matches)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").cast("long").alias("first_word"),
            F.array_max("base.start").cast("long").alias("last_word"),
            F.concat_ws(",", F.sort_array(F.array_distinct("base.label"))).alias(
                "base_labels"
            ),
            F.concat_ws(",", F.sort_array(F.array_distinct("matches.label"))).alias(
                "labels"
            ),
            F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
        )
    )
