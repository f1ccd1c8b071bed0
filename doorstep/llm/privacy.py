"""Redact personal data (PII) from documents, along with the terms that could re-identify it.

Masking an address doesn't help if the name beside it only ever occurs with that address.
Following C-sanitisation (Sánchez and Batet, 2016), a term t discloses a protected entity e by

    PMI(e, t) / IC(e) = log(p(e | t) / p(e)) / -log p(e),

the fraction of the entity's information content that the term carries, with probabilities estimated
from the distinct texts of the corpus. Only built-in Spark functions are used.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.sources.storage import ensure_checkpoint_dir

# Regexes for each kind of PII. The lookbehinds and possessive quantifiers don't change the matches;
# they keep the search linear and avoid stack overflows on very long runs of letters or digits.
ENTITY_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Adjacent numbers merge into a single match that fails validation. This fallback finds a card
# number as one run of digits, or a phone number up to the first separator after its tenth digit.
NUMBER_PATTERN = (
    r"(?:(?<![0-9])[0-9]{14,19}|\+[0-9](?:[\x20().-]*+[0-9]){9,14}?)(?![0-9])"
)
SPAN_KINDS = (*ENTITY_PATTERNS, "number", "term")

# A text that matches none of these contains no detectable PII.
PREFILTER_PATTERNS = (
    r"@",
    r"\.[0-9]++\.[0-9]++\.[0-9]",
    r"[0-9](?:[\x20-]?[0-9]){13}",
    r"\+[0-9]",
)

WORD_CHARS = r"\p{L}\p{M}\p{N}"
TERM_PATTERN = rf"[{WORD_CHARS}]+"

# A term is generalised to a prefix of this length, like truncating a postcode to its area.
STEM_LENGTH = 3
REDACTION_PLACEHOLDER = "[redacted]"

# A text is a near duplicate if it shares at least `SHARED_BY_COPIES` shingle MinHashes with earlier
# texts. For two texts, the probability is 98% at a Jaccard similarity of 0.8, and 0.2% at 0.4.
SHINGLE_WORDS = 5
MIN_HASHES = 32
SHARED_BY_COPIES = 21

# Spark finds a character offset by linear scan, so texts are edited in blocks of this size.
BLOCK_CHARACTERS = 1_000


def _find_match_spans(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return each `text`'s leftmost matches: `digest`, `kind`, `value`, `start`, exclusive `end`.

    Spark doesn't return match offsets, so they are derived from cumulative gap and match lengths.
    """
    matches_by_kind = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.arrays_zip(
                F.split("text", pattern).alias("gap"),
                F.regexp_extract_all("text", F.lit(pattern), 0).alias("value"),
            ).alias("parts"),
        )
        for kind, pattern in patterns.items()
    ]
    match_window = Window.partitionBy("digest", "kind").orderBy("number")
    return (
        texts.select("digest", F.inline(F.array(*matches_by_kind)))
        .select("digest", "kind", F.posexplode("parts").alias("number", "part"))
        .select(
            "digest", "kind", "number", "part.value", F.length("part.gap").alias("gap")
        )
        .filter(F.col("value").isNotNull())
        .withColumn(
            "end",
            F.sum(F.col("gap") + F.length("value")).over(match_window).cast("int"),
        )
        .select(
            "digest",
            "kind",
            "value",
            (F.col("end") - F.length("value")).alias("start"),
            "end",
        )
    )


def _is_valid_entity(kind: Column, value: Column) -> Column:
    """Validate a match according to its kind: octet range, Luhn checksum or digit count."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    addends = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0).cast("array<int>"),
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    luhn_sum = F.aggregate(addends, F.lit(0), lambda acc, x: acc + x)
    has_valid_octets = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        F.when(kind == "ip", has_valid_octets)
        .when(kind == "card", F.length(digits).between(14, 19) & (luhn_sum % 10 == 0))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .when(kind == "number", value.startswith("+") | (luhn_sum % 10 == 0))
        .otherwise(True)
    )


def _stem(term: Column) -> Column:
    return F.concat(F.substring(term, 1, STEM_LENGTH), F.lit("*"))


def _group_by_document_set(df: DataFrame, key_col: str) -> DataFrame:
    """Add a 128-bit `group` hash shared by `key_col` values that occur in the same set of texts."""
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "digest", "texts")) for seed in (1, 2)]
    group = F.struct(hashes[0].alias("high"), hashes[1].alias("low")).alias("group")
    return df.join(df.groupBy(key_col).agg(group).checkpoint(), key_col).checkpoint()


def _extract_words(text: Column | str) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0), lambda word: F.lower(word)
    )


def _count_original_texts(
    occurrences: DataFrame, texts: DataFrame, keys: list[str]
) -> DataFrame:
    """Count the texts per `keys` group, excluding near duplicates of texts with a lower digest."""
    shingles = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))),
        lambda start: F.xxhash64(
            *(F.get("words", start + i) for i in range(SHINGLE_WORDS))
        ),
    )

    def min_hash(seed: int) -> Column:
        return F.array_min(
            F.transform("shingles", lambda x: F.xxhash64(x, F.lit(seed)))
        )

    sketches = (
        texts.join(occurrences.select("digest"), "digest", "left_semi")
        .select("digest", _extract_words("text").alias("words"))
        .select("digest", shingles.alias("shingles"))
        .select("digest", F.array(*map(min_hash, range(MIN_HASHES))).alias("sketch"))
    )
    return (
        occurrences.join(sketches, "digest")
        .select(*keys, "digest", F.explode_outer("sketch").alias("min_hash"))
        .groupBy(*keys, "min_hash")
        .agg(F.min("digest").alias("digest"))
        .groupBy(*keys, "digest")
        .agg(F.count("*").alias("own_hashes"))
        .filter(F.col("own_hashes") > MIN_HASHES - SHARED_BY_COPIES)
        .groupBy(*keys)
        .count()
    )


def _find_term_replacements(
    texts: DataFrame,
    candidate_texts: DataFrame,
    entities: DataFrame,
    max_disclosure: float,
    min_support: int,
) -> DataFrame:
    """Return the replacement (`by`) for each term (`form`) that discloses an entity, per `digest`.

    Entities that occur in the same set of texts are scored as one group, and so are forms. Two long
    contact lists therefore produce a few pairs of groups instead of every address-name pair.
    """
    mentions = entities.select("digest", "entity").distinct().checkpoint()
    entity_counts = mentions.groupBy("entity").agg(F.count("*").alias("texts"))
    frequent_entities = entity_counts.filter(F.col("texts") >= min_support).checkpoint()
    entity_groups = (
        _group_by_document_set(mentions.join(frequent_entities, "entity"), "entity")
        .select(
            "digest",
            F.col("group").alias("entities"),
            F.col("texts").alias("with_entity"),
        )
        .distinct()
        .checkpoint()
    )

    # A form is either a term or its stem. Both are counted once per text (document frequency).
    distinct_terms = F.array_distinct(_extract_words("text")).alias("terms")
    forms = F.array_union("terms", F.transform("terms", _stem))
    form_counts = (
        texts.select(distinct_terms)
        .select(F.explode(F.array_append(forms, "")).alias("form"))
        .groupBy("form")
        .agg(F.count("*").alias("texts"))
        .filter((F.col("texts") >= min_support) | (F.col("form") == ""))
        # Common words are hot keys, and Spark can't split a skewed join directly on an aggregate.
        .checkpoint()
    )
    # The empty form is a sentinel added to every text, so its count is the total number of texts.
    num_texts = (
        form_counts.filter(F.col("form") == "").agg(F.max("texts")).first()[0] or 1
    )
    p_entity = F.col("with_entity") / num_texts

    def exceeds_max_disclosure(joint_count: Column) -> Column:
        mutual_information = F.log(joint_count / F.col("texts") / p_entity)
        return mutual_information > max_disclosure * -F.log(p_entity)

    # Prune pairs by an upper bound: disclosure is highest when a form occurs in all of an entity's
    # texts. A form that fails this check for a text's most frequent entity fails for the rest too.
    could_disclose = exceeds_max_disclosure(F.col("with_entity"))
    max_entity_counts = entity_groups.groupBy("digest").agg(
        F.max("with_entity").alias("with_entity")
    )
    rare_forms = (
        candidate_texts.join(max_entity_counts, "digest")
        .select("digest", "with_entity", distinct_terms)
        .select("digest", "with_entity", F.explode(forms).alias("form"))
        .join(form_counts, "form")
        .filter(could_disclose)
        .drop("with_entity")
        .checkpoint()
    )
    form_groups = _group_by_document_set(rare_forms, "form")
    candidate_pairs = (
        form_groups.select("digest", "group", "texts")
        .distinct()
        .join(entity_groups, "digest")
        .filter(could_disclose)
        .checkpoint()
    )
    pair_keys = ["entities", "group"]
    disclosing_pairs = (
        candidate_pairs.groupBy(*pair_keys, "with_entity", "texts")
        .agg(F.count("*").alias("with_both"))
        .filter(
            (F.col("with_both") >= min_support)
            & exceeds_max_disclosure(F.col("with_both"))
        )
    )
    occurrences = candidate_pairs.join(
        disclosing_pairs.select(*pair_keys).checkpoint(), pair_keys
    ).checkpoint()
    supported_pairs = _count_original_texts(
        occurrences, candidate_texts, pair_keys
    ).filter(F.col("count") >= min_support)
    disclosures = (
        occurrences.join(supported_pairs.checkpoint(), pair_keys)
        .select("digest", *pair_keys)
        .checkpoint()
    )

    # Fully redact a term if its stem discloses any of the same entities.
    stems = form_groups.select(
        "digest", F.col("form").alias("stem"), F.col("group").alias("stems")
    )
    terms = (
        form_groups.join(disclosures, ["digest", "group"], "left_semi")
        .withColumn("stem", _stem(F.col("form")))
        .join(stems, ["digest", "stem"], "left")
        .checkpoint()
    )
    stem_keys = ["digest", "group", "stems"]
    disclosing_stems = (
        terms.select(*stem_keys)
        .distinct()
        .join(disclosures, ["digest", "group"])
        .join(
            disclosures.withColumnRenamed("group", "stems"),
            ["digest", "entities", "stems"],
        )
        .select(*stem_keys, F.lit(True).alias("is_bad"))
        .distinct()
    )
    can_generalise = F.col("is_bad").isNull() & (F.length("form") > STEM_LENGTH)
    replacement = (
        F.when(can_generalise, F.col("stem"))
        .otherwise(REDACTION_PLACEHOLDER)
        .alias("by")
    )
    return (
        terms.join(disclosing_stems, stem_keys, "left")
        .select("digest", "form", replacement)
        .checkpoint()
    )


def sanitise(
    documents: DataFrame, max_disclosure: float = 0.9, min_support: int = 2
) -> DataFrame:
    """Return the documents with their `text` sanitised and the `spans` that were changed.

    The protected entities are email addresses, IP addresses, card numbers and phone numbers. Each
    is replaced with its kind in brackets. A term co-occurs with an entity in every distinct text
    that contains both, at any distance. It discloses the entity if its score exceeds
    `max_disclosure` and at least `min_support` of those texts are not near duplicates of each
    other, since duplicates share their rare words and add no independent evidence. In every
    document that mentions the entity, such a term is generalised to its prefix, or redacted if the
    prefix also discloses the entity. Documents without entities are returned unchanged.

    Each span has a `start` and exclusive `end`, in code points of the original text, and a `kind`,
    which is "term" for a disclosing term and "number" for a card or phone number adjacent to other
    digits. Spans are sorted by start, then in `SPAN_KINDS` order.

    Results depend only on the text, so ids may be null or duplicated. All rows are returned, and
    duplicate texts don't affect the results. Null texts stay null, long texts are sanitised in
    full, and empty input returns no rows. Other columns pass through, except that an existing
    `spans` column is overwritten.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    is_candidate = reduce(or_, (text.rlike(pattern) for pattern in PREFILTER_PATTERNS))
    candidates = (
        documents.filter(is_candidate)
        .select(
            F.unhex(F.sha2("text", 256)).alias("digest"), F.struct("*").alias("row")
        )
        .checkpoint()
    )
    texts = (
        candidates.groupBy("digest").agg(F.first("row.text").alias("text")).checkpoint()
    )

    kind, value = F.col("kind"), F.col("value")
    digits = F.when(
        kind.isin("card", "phone", "number"), F.regexp_replace(value, "[^0-9]", "")
    )
    entities = (
        _find_match_spans(texts, ENTITY_PATTERNS | {"number": NUMBER_PATTERN})
        .filter(_is_valid_entity(kind, value))
        .withColumn("entity", F.xxhash64(digits.otherwise(F.lower(value))))
        .drop("value")
        .checkpoint()
    )

    all_texts = documents.select(text.alias("text")).distinct()
    replacements = _find_term_replacements(
        all_texts, texts, entities, max_disclosure, min_support
    )
    disclosing_terms = (
        _find_match_spans(
            texts.join(replacements, "digest", "left_semi"), {"term": TERM_PATTERN}
        )
        .withColumn("form", F.lower(value))
        .join(replacements, ["digest", "form"])
        .drop("value", "form")
    )

    # `covered` is the maximum end of the preceding spans. Drop terms and numbers nested in one.
    span_window = Window.partitionBy("digest").orderBy("start", "rank")
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    edit_struct = F.struct("start", "rank", "end", "kind", "covered", "by")
    edits = (
        entities.drop("entity")
        .withColumn("by", F.concat(F.lit("["), kind, F.lit("]")))
        .unionByName(disclosing_terms)
        .withColumn("rank", F.array_position(F.lit(list(SPAN_KINDS)), kind))
        .withColumn("covered", F.coalesce(max_prev_end, F.lit(0)))
        .filter(kind.isin(*ENTITY_PATTERNS) | (F.col("end") > F.col("covered")))
        .groupBy("digest")
        .agg(
            F.sort_array(F.collect_list(edit_struct)).alias("edits"),
            F.max("end").alias("last_end"),
        )
        .checkpoint()
    )

    def slice_text(start: Column, end: Column) -> Column:
        first, last = [
            F.floor(offset / BLOCK_CHARACTERS).cast("int") for offset in (start, end)
        ]
        blocks = F.transform(F.sequence(first, last), lambda i: F.get("blocks", i))
        return F.substring(
            F.concat_ws("", blocks), start % BLOCK_CHARACTERS + 1, end - start
        )

    blocks = F.regexp_extract_all(
        "row.text", F.lit(f"(?s).{{1,{BLOCK_CHARACTERS}}}"), 0
    )
    edited_segments = F.transform(
        "edits",
        lambda edit: F.concat(
            slice_text(edit.covered, F.greatest(edit.start, edit.covered)),
            F.when(edit.end > edit.covered, edit.by).otherwise(""),
        ),
    )
    trailing_text = slice_text(F.coalesce("last_end", F.lit(0)), F.length("row.text"))
    spans = F.transform("edits", lambda edit: edit.dropFields("rank", "covered", "by"))
    empty_spans = F.array().cast("array<struct<start int, end int, kind string>>")
    sanitised_row = (
        F.col("row")
        .withField("text", F.concat_ws("", edited_segments, trailing_text))
        .withField("spans", F.coalesce(spans, empty_spans))
    )
    return (
        candidates.join(edits, "digest", "left")
        .withColumn("blocks", blocks)
        .select(sanitised_row.alias("row"))
        .select("row.*")
        .unionByName(documents.filter(~is_candidate).withColumn("spans", empty_spans))
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII by kind and list the spans that sanitising it would change.

    `spans` lists all changes as kind:start:end. `base_sha256` hashes only the spans of the four
    counted kinds, so it depends on the text alone and not on the rest of the corpus.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    span_strings = F.transform(
        "spans", lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    entity_spans = F.filter(
        span_strings,
        lambda span: F.substring_index(span, ":", 1).isin(*ENTITY_PATTERNS),
    )
    other_counts = {
        kind: F.size(F.array_remove("spans.kind", kind)) for kind in ENTITY_PATTERNS
    }
    counts = [
        (F.size("spans") - n).cast("long").alias(f"n_{kind}")
        for kind, n in other_counts.items()
    ]
    return sanitise(documents).select(
        "doc_id",
        *counts,
        F.sha2(F.concat_ws(",", entity_spans), 256).alias("base_sha256"),
        F.concat_ws(",", span_strings).alias("spans"),
    )
