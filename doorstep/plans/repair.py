"""Data repair learned from clean records: abbreviations, state imputation and address parsing."""

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.cleaning import (
    clean_directory_address,
    lookup_sub_region,
    sub_region_or_default,
    words,
)
from doorstep.functions.comparison import common_length
from doorstep.plans.directory import load_matchable_rows
from doorstep.plans.learning import HOLD_OUT_EVERY
from doorstep.plans.links import resolved_links
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.sources import schemas
from doorstep.sources.storage import ensure_checkpoint_dir, new_output_dir

# A token's class label is the index of its address component in this list.
ADDRESS_PARTS = ["house_number", "street", "unit", "remarks"]

# Patterns for well-formed first and second address lines.
LINE1_PATTERN = (
    r"\A(?:(\p{Nd}+) "  # a house number
    r"((?:\p{Nd}*\p{L}+[.,]? ){1,3}\p{L}+[.,]?)"  # and a street of two to four words,
    r"|(p\.?o\.? box \p{Nd}+))\z"  # or a PO box
)
LINE2_PATTERN = (
    r"\A(?:((?:\p{L}+\.? |#)\p{Nd}+\p{L}?"  # an optional unit like "ste. 4b", "#12"
    r"|\p{Nd}+(?:st|nd|rd|th) fl\p{L}*)(?: |\z))?"  # or "2nd floor",
    r"(\P{Nd}*)\z"  # followed by remarks without digits
)

# A house number with no space before the street: matches "12oak road" but not "12th street".
UNSPACED_HOUSE_NUMBER_PATTERN = r"\A\p{Nd}+(?=\p{L}{3})"

# Sample weight of manual labels relative to weak ones. Only manual labels cover malformed input.
MANUAL_LABEL_WEIGHT = 5


def learned_abbreviations(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    min_support: int = 3,
) -> DataFrame:
    """Mine abbreviations from sites and their manually linked directory rows.

    First address lines with the same word count are compared by position. A word abbreviates
    another if it has the same first letter and is a subsequence at least two letters shorter, which
    rules out most typos. `support` counts distinct directory rows, so one heavily linked site can't
    inflate it. A pair is `accepted` if its support reaches `min_support` and is more than half of
    the total for its short form.
    """
    ensure_checkpoint_dir(spark)
    sites = spark.read.schema(schemas.SITES_SCHEMA).parquet(f"{data_dir}/sites.parquet")
    directory = (
        load_matchable_rows(spark, data_dir, rules)
        .select("row_ord", "site_key", "address", words("address1").alias("listed"))
        .checkpoint()
    )

    site_col = F.col("keyed")
    directory_col = F.col("listed")
    short_word = F.col("short_word")
    long_word = F.col("long_word")
    site_word_is_shorter = F.length(site_col) < F.length(directory_col)
    word_pairs = (
        resolved_links(spark, data_dir, rules, directory)
        .filter(F.col("is_comparable"))
        .select("site_id", "row_ord")
        .distinct()
        .join(sites.select("site_id", words("address1").alias("keyed")), "site_id")
        .join(directory, "row_ord")
        .filter(F.size(site_col) == F.size(directory_col))
        .select("row_ord", F.inline(F.arrays_zip(site_col, directory_col)))
        .select(
            "row_ord",
            F.when(site_word_is_shorter, site_col)
            .otherwise(directory_col)
            .alias("short_word"),
            F.when(site_word_is_shorter, directory_col)
            .otherwise(site_col)
            .alias("long_word"),
        )
        .filter(F.length(long_word) - F.length(short_word) >= 2)
        .filter(
            (F.ascii(short_word) == F.ascii(long_word))
            & ~F.concat(short_word, long_word).rlike(r"\p{Nd}")
        )
        .groupBy(short_word, long_word)
        .agg(F.count_distinct("row_ord").alias("support"))
        .filter(common_length(short_word, long_word) == F.length(short_word))
        .checkpoint()
    )
    totals = word_pairs.groupBy(short_word).agg(F.sum("support").alias("total"))
    confidence = F.col("support") / F.col("total")
    return word_pairs.join(totals, "short_word").select(
        *word_pairs.columns,
        confidence.alias("confidence"),
        ((F.col("support") >= min_support) & (confidence > 0.5)).alias("accepted"),
    )


def state_imputation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each site's state from its ZIP and city to avoid falling back to the default region.

    The features are the city, the ZIP and its three- and two-digit prefixes. Each feature value
    votes for the states it co-occurred with in training. Votes are weighted by the feature's `edge`:
    the rate at which two sites with the same value share a state, less the majority-class baseline
    accuracy. Features that don't clearly beat the baseline are dropped, and sites with no votes get
    the most frequent state. Holdout accuracy is written to `<output_dir>/quality`.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_output_dir(spark, "state-model")

    # Restore leading zeros: three or four digits are a ZIP, and seven or eight are a ZIP+4.
    digits = F.regexp_extract("zip", "0*([1-9][0-9]{2,8})", 1)
    padded_length = F.when(F.length(digits) > 5, 9).otherwise(5)
    zip_digits = F.when(digits != "", F.lpad(digits, padded_length, "0"))
    features = F.array(
        F.nullif(F.array_join(words("city"), " "), F.lit("")),
        *[F.substring(zip_digits, 1, width) for width in (5, 3, 2)],
    )
    is_known_state = lookup_sub_region("state", rules).isNotNull()
    sites = (
        spark.read.schema(schemas.SITES_SCHEMA)
        .parquet(f"{data_dir}/sites.parquet")
        .select(
            "site_id",
            F.when(is_known_state, F.upper(F.rtrim("state"))).alias("known_state"),
            (F.col("site_id") % HOLD_OUT_EVERY == 0).alias("held_out"),
            features.alias("clues"),
        )
        .checkpoint()
    )
    exploded_features = F.posexplode("clues").alias("kind", "clue")

    training = sites.filter(F.col("known_state").isNotNull() & ~F.col("held_out"))
    state_counts = dict(training.groupBy("known_state").count().collect())
    most_frequent_state = max(sorted(state_counts), key=state_counts.get, default=None)
    baseline_accuracy = (
        state_counts[most_frequent_state] / sum(state_counts.values())
        if most_frequent_state
        else 0.0
    )
    cooccurrences = (
        training.select("known_state", exploded_features)
        .filter(F.col("clue").isNotNull())
        .groupBy("kind", "clue", "known_state")
        .agg(F.count("*").cast("double").alias("seen"))
        .checkpoint()
    )
    frequency, total = F.col("seen"), F.col("total")
    value_stats = cooccurrences.groupBy("kind", "clue").agg(
        F.sum(frequency).alias("total"),
        F.sum(frequency * (frequency - 1)).alias("agreeing_pairs"),
    )
    agreement_rate = F.sum(F.col("agreeing_pairs") / (total - 1)) / F.sum(total)
    # Small enough to broadcast: at most one row for each of the four features.
    feature_weights = (
        value_stats.filter(total > 1)
        .groupBy("kind")
        .agg(
            (agreement_rate - baseline_accuracy - 1 / F.sqrt(F.sum(total))).alias(
                "edge"
            )
        )
        .filter(F.col("edge") > 0)
    )
    # Use integer votes so that the total doesn't depend on summation order.
    votes = (
        cooccurrences.join(value_stats, ["kind", "clue"])
        .join(F.broadcast(feature_weights), "kind")
        .select(
            "kind",
            "clue",
            "known_state",
            F.ceil(1e6 * F.col("edge") * frequency / (total + 1)).alias("vote"),
        )
        .checkpoint()
    )
    predictions = (
        sites.select("clues")
        .distinct()
        .select("clues", exploded_features)
        .join(votes, ["kind", "clue"])
        .groupBy("clues", "known_state")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("clues")
        .agg(
            F.min_by("known_state", F.struct(-F.col("votes"), "known_state")).alias(
                "voted_state"
            )
        )
        .checkpoint()
    )
    site_predictions = (
        sites.join(predictions, "clues", "left")
        .withColumn(
            "predicted_state", F.coalesce("voted_state", F.lit(most_frequent_state))
        )
        .select("site_id", "known_state", "held_out", "predicted_state")
        .withColumn(
            "predicted_sub_region", sub_region_or_default("predicted_state", rules)
        )
    )

    true_state = F.col("known_state")
    metrics = site_predictions.filter(true_state.isNotNull() & F.col("held_out")).agg(
        F.count("*").alias("held_out_sites"),
        F.avg((true_state == F.col("predicted_state")).cast("int")).alias("accuracy"),
        F.avg((true_state == most_frequent_state).cast("int")).alias("blind_accuracy"),
    )
    metrics.write.mode("overwrite").parquet(f"{output_dir}/quality")
    return site_predictions


def _weakly_labelled_addresses(records: DataFrame) -> DataFrame:
    """Return each well-formed address as one `address` string with regex-derived token `labels`."""
    parts = {
        "house_number": F.regexp_extract("address1", LINE1_PATTERN, 1),
        "street": F.regexp_extract("address1", LINE1_PATTERN, 2),
        "box": F.regexp_extract("address1", LINE1_PATTERN, 3),
        "unit": F.regexp_extract("address2", LINE2_PATTERN, 1),
        "remarks": F.regexp_extract("address2", LINE2_PATTERN, 2),
    }
    labels = {
        name: F.array_repeat(
            F.lit(float(ADDRESS_PARTS.index("street" if name == "box" else name))),
            F.regexp_count(name, F.lit("[^ ]+")),
        )
        for name in parts
    }

    def build_example(*part_names: str) -> Column:
        text = F.concat_ws(" ", *[F.nullif(name, F.lit("")) for name in part_names])
        return F.struct(
            text.alias("address"),
            F.concat(*map(labels.get, part_names)).alias("labels"),
        )

    # Units are sometimes entered first, so add that variant for addresses with a unit and no remarks.
    original = build_example(*parts)
    unit_first = build_example("unit", "house_number", "street", "box")
    line2_is_unit_only = (F.col("unit") != "") & (F.col("remarks") == "")
    variants = F.when(line2_is_unit_only, F.array(original, unit_first)).otherwise(
        F.array(original)
    )
    return (
        records.select(
            [
                clean_directory_address(line, F.lit("")).alias(line)
                for line in records.columns
            ]
        )
        .distinct()
        .filter(
            F.col("address1").rlike(LINE1_PATTERN)
            & F.col("address2").rlike(LINE2_PATTERN)
        )
        .withColumns(parts)
        .select(
            (F.xxhash64("address1") % HOLD_OUT_EVERY == 0).alias("held_out"),
            F.inline(variants),
        )
    )


def _manually_labelled_addresses(annotated_sites: DataFrame) -> DataFrame:
    """Return each manually annotated address as one `address` string with its token `labels`.

    A token gets a null label if it matches no component (e.g. due to a typo) or more than one.
    """

    def tokenize(text: Column) -> Column:
        return F.split(F.translate(text, ",;", ""), " ")

    def label_token(token: Column) -> Column:
        part_mask = F.transform("parts", lambda part: F.array_contains(part, token))
        is_unambiguous = (token != "") & (F.size(F.array_remove(part_mask, False)) == 1)
        return F.when(is_unambiguous, F.array_position(part_mask, True) - 1).cast(
            "double"
        )

    parts = [
        tokenize(clean_directory_address(part, F.lit(""))) for part in ADDRESS_PARTS
    ]
    first_line = clean_directory_address("address1", F.lit(""))
    return (
        annotated_sites.select(
            (F.xxhash64(first_line) % HOLD_OUT_EVERY == 0).alias("held_out"),
            "address",
            F.array(*parts).alias("parts"),
        )
        .distinct()
        .withColumn("labels", F.transform(tokenize(F.col("address")), label_token))
        .drop("parts")
    )


def address_component_parse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each site's address into house number, street, unit and remarks.

    Trains a token classifier on the manual annotations in `address_labels`, if that table exists,
    and on weak labels from well-formed records: a number and a street on the first line, and a
    unit, remarks or both on the second. The model never sees the line break, so it also handles
    malformed records: a unit on the first line, swapped lines or misspelled keywords. A PO box is
    labelled as a street.

    The model is saved to `<output_dir>/model`. One in five first lines is held out, and token
    accuracy per component on those addresses is written to `<output_dir>/quality`, both overall
    and for the manually labelled subset. `confidence` is the lowest predicted-class probability
    among an address's tokens. Without training data, every token is labelled as street.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_output_dir(spark, "address-parser")
    sites = spark.read.schema(schemas.SITES_SCHEMA).parquet(f"{data_dir}/sites.parquet")
    directory = spark.read.schema(schemas.SITE_DIRECTORY_SCHEMA).parquet(
        f"{data_dir}/site_directory.parquet"
    )
    try:
        annotations = spark.read.schema(schemas.ADDRESS_LABELS_SCHEMA).parquet(
            f"{data_dir}/address_labels.parquet"
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        annotations = spark.createDataFrame([], schemas.ADDRESS_LABELS_SCHEMA)
    full_address = clean_directory_address("address1", "address2")
    sites = sites.withColumn(
        "address", F.regexp_replace(full_address, UNSPACED_HOUSE_NUMBER_PATTERN, "$0 ")
    )

    # Each token has a shape and a kind: "ste." maps to "ste" and "a", and "19th" to "9th" and "9a".
    normalized = F.regexp_replace(F.translate("address", ".,", ""), r"\p{Nd}+", "9")
    token_arrays = {
        "shapes": F.split(normalized, " "),
        "kinds": F.split(F.regexp_replace(normalized, r"\p{L}+", "a"), " "),
    }
    exploded_tokens = F.posexplode(F.split("address", " ")).alias("place", "word")

    def get_token(array_col: str, offset: int) -> Column:
        return F.coalesce(F.get(array_col, F.col("place") + offset), F.lit(" "))

    features = {
        "shape": get_token("shapes", 0),
        "shape_before": get_token("shapes", -1),
        "shape_two_before": get_token("shapes", -2),
        "shape_after": get_token("shapes", 1),
        "outline": F.concat_ws(
            "|", get_token("kinds", -1), get_token("kinds", 0), get_token("kinds", 1)
        ),
        "lead_in": F.concat_ws(
            "|", get_token("kinds", -3), get_token("kinds", -2), get_token("kinds", -1)
        ),
        "setting": F.concat_ws(
            "|", F.get("kinds", 0), F.least("place", F.lit(8)), get_token("kinds", 0)
        ),
    }
    records = sites.select("address1", "address2").unionByName(
        directory.select("address1", "address2")
    )
    manual_examples = _manually_labelled_addresses(
        sites.join(annotations, "site_id")
    ).withColumn("marked", F.lit(True))
    examples = (
        _weakly_labelled_addresses(records)
        .withColumn("marked", F.lit(False))
        .unionByName(manual_examples)
        .withColumns(token_arrays)
        .select("*", exploded_tokens)
        .withColumns(features | {"label": F.get("labels", "place")})
        .filter(F.col("label").isNotNull())
        .groupBy("held_out", "marked", "label", *features)
        .count()
        .withColumn(
            "weight",
            F.col("count") * F.when(F.col("marked"), MANUAL_LABEL_WEIGHT).otherwise(1),
        )
        .checkpoint()
    )
    training = examples.filter(~F.col("held_out"))
    held_out = examples.filter(F.col("held_out"))
    addresses = sites.select("site_id", "address")
    site_tokens = (
        addresses.select("address")
        .filter(F.col("address") != "")
        .distinct()
        .withColumns(token_arrays)
        .select("*", exploded_tokens)
        .withColumns(features)
    )

    if training.isEmpty():
        default_prediction = {
            "prediction": F.lit(ADDRESS_PARTS.index("street")),
            "certainty": F.lit(0.0),
        }
        predictions = site_tokens.withColumns(default_prediction)
        held_out = held_out.withColumns(default_prediction)
    else:
        hasher = FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=2**14
        )
        classifier = LogisticRegression(
            family="multinomial", weightCol="weight", regParam=1e-4, maxIter=20
        )
        model = Pipeline(stages=[hasher, classifier]).fit(training)
        model.write().overwrite().save(f"{output_dir}/model")
        max_probability = F.array_max(vector_to_array("probability"))
        predictions = model.transform(site_tokens).withColumn(
            "certainty", max_probability
        )
        held_out = model.transform(held_out)

    is_correct = F.col("prediction") == F.col("label")
    true_part = F.get(F.lit(ADDRESS_PARTS), F.col("label").cast("int"))
    correct_count = F.when(is_correct, F.col("count")).otherwise(0)
    manual_token_count = F.sum(F.when(F.col("marked"), F.col("count")))
    metrics = held_out.groupBy(true_part.alias("part")).agg(
        F.sum("count").alias("words"),
        (F.sum(correct_count) / F.sum("count")).alias("accuracy"),
        F.zeroifnull(manual_token_count).alias("marked_words"),
        (F.sum(F.when(F.col("marked"), correct_count)) / manual_token_count).alias(
            "marked_accuracy"
        ),
    )
    metrics.write.mode("overwrite").parquet(f"{output_dir}/quality")

    def concat_part_tokens(part: str) -> Column:
        belongs_to_part = F.col("prediction") == ADDRESS_PARTS.index(part)
        sorted_tokens = F.sort_array(
            F.collect_list(F.when(belongs_to_part, F.struct("place", "word")))
        )
        return F.array_join(sorted_tokens["word"], " ").alias(part)

    parsed = (
        predictions.groupBy("address")
        .agg(
            *map(concat_part_tokens, ADDRESS_PARTS),
            F.round(F.min("certainty"), 3).alias("confidence"),
        )
        .replace("", None)
        .checkpoint()
    )
    return addresses.join(parsed, "address", "left").select("site_id", *parsed.columns)


JOBS = (learned_abbreviations, state_imputation, address_component_parse)
