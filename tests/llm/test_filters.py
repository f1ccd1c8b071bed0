"""Tests for the toxicity model and the URL filter. All insults and URLs are synthetic."""

import math
import os
import random
import re
import threading
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from doorstep.llm import filters
from doorstep.llm.filters import UrlRule
from tests.brute_force import group_by
from tests.comparing import assert_rows_equal
from tests.llm.conftest import generate_text


def make_labels_df(spark, labels):
    columns = [pa.array([row[i] for row in labels], pa.int64()) for i in range(2)]
    return spark.createDataFrame(pa.table(columns, names=["doc_id", "toxic"]))


def make_labeled_examples(documents, labels):
    labels_df = make_labels_df(documents.sparkSession, labels.items())
    return documents.drop("toxic").join(labels_df, "doc_id")


def insert_insults(rng, text, insults=("grubwit", "snarfle", "dunderhoof")):
    words = text.split()
    for _ in range(2 + len(words) // 50):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def reference_margins(rows, labels):
    """Compute toxicity margins in pure Python, checking that both class models are normalised."""

    def trigrams(text):
        words = ["", "", *text.split(), ""]
        return list(zip(words, words[1:], words[2:]))

    counts = Counter()
    toxic_counts = Counter()
    bigram_contexts = defaultdict(set)
    for doc_id, text in rows:
        for context, *bigram in trigrams(text) if doc_id in labels else []:
            counts[*bigram] += 1
            toxic_counts[*bigram] += labels[doc_id]
            bigram_contexts[*bigram].add((context, labels[doc_id]))
    contexts = Counter()
    toxic_contexts = Counter()
    next_words = defaultdict(list)
    for (prev, word), n in counts.items():
        contexts[word] += 1
        toxic_contexts[word] += toxic_counts[prev, word] / n
        next_words[prev].append(word)
    prior = (toxic_contexts.total() + 0.5) / (contexts.total() + 1)

    def discount_counts(total, toxic_rate, clean_rate):
        toxic_threshold, clean_threshold = (
            3 * p / (2 * p + 1) for p in (prior, 1 - prior)
        )
        excess_rates = toxic_rate - toxic_threshold, clean_rate - clean_threshold
        return [max(total * excess - 1.5, 0) for excess in excess_rates]

    def interpolate(total, discounted, lower_order):
        return (discounted[0] + lower_order * (total - sum(discounted))) / total

    word_toxicity = {}
    for word, n in contexts.items():
        discounted = discount_counts(
            n, toxic_contexts[word] / n, 1 - toxic_contexts[word] / n
        )
        if n >= 4 or any(discounted):
            word_toxicity[word] = interpolate(n, discounted, prior)

    def bigram_toxicity(*bigram):
        classes = [label for _, label in bigram_contexts[bigram]]
        rates = toxic_counts[bigram] / counts[bigram], sum(classes) / len(classes)
        discounted = discount_counts(len(classes), min(rates), 1 - max(rates))
        return interpolate(
            len(classes), discounted, word_toxicity.get(bigram[1], prior)
        )

    def build_model(weight):
        word_mass = {
            word: weight(s) * (contexts[word] - 0.75)
            for word, s in word_toxicity.items()
        }
        residual = weight(prior) * (
            contexts.total() + 1 - sum(contexts[w] - 0.75 for w in word_mass)
        )
        total = sum(word_mass.values()) + residual
        vocab = [*contexts, None]
        unigram = {
            word: (word_mass.get(word, 0) + residual / len(vocab)) / total
            for word in vocab
        }

        def probability(prev, word):
            frequent = {
                w: counts[prev, w] for w in next_words[prev] if counts[prev, w] >= 4
            }
            mass = {
                w: weight(bigram_toxicity(prev, w)) * (n - 0.75)
                for w, n in frequent.items()
            }
            prev_count = sum(counts[prev, w] for w in next_words[prev])
            backoff = (
                weight(prior)
                * (prev_count - sum(frequent.values()) + 0.75 * len(frequent))
                or 1
            )
            lower_order = unigram.get(word, unigram[None])
            return (mass.get(word, 0) + backoff * lower_order) / (
                sum(mass.values()) + backoff
            )

        assert sum(probability("ko", word) for word in unigram) == pytest.approx(1)
        return probability

    p_toxic = build_model(lambda s: s)
    p_clean = build_model(lambda s: 1 - s)
    return {
        doc_id: sum(math.log(p_toxic(*t[1:]) / p_clean(*t[1:])) for t in trigrams(text))
        / len(trigrams(text))
        for doc_id, text in rows
    }


@pytest.mark.parametrize("broadcast_rows", [filters.BROADCAST_ROWS, 60, 0])
def test_margins_match_reference(corpus, monkeypatch, broadcast_rows):
    monkeypatch.setattr(filters, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(12)
    insults = ("grubwit", "vi vi")
    rows = [(n, generate_text(rng, 40) + " vi") for n in range(150)]
    rows = [
        (n, text if n % 6 else insert_insults(rng, text, insults)) for n, text in rows
    ]
    labels = {n: int(n % 6 == 0) for n in range(120)}
    result = filters.toxicity_margins(
        corpus(rows), make_labeled_examples(corpus(rows), labels)
    )
    margins = {row.doc_id: row.margin for row in result.collect()}
    assert margins == pytest.approx(reference_margins(rows, labels), abs=1e-8)


def test_calibration_uses_out_of_fold_margins(spark, corpus):
    rng = random.Random(14)
    rows = [(n, generate_text(rng, 40)) for n in range(150)]
    rows = [(n, text if n % 5 else insert_insults(rng, text)) for n, text in rows]
    rows += [(1000 + n, text) for n, text in rows[:20]]
    labels = {n: int(n % 5 == 0) for n, _ in rows}
    folds = dict(
        corpus(rows)
        .select("doc_id", F.pmod(F.xxhash64("text"), filters.NUM_FOLDS))
        .collect()
    )
    oof_margins = {}
    for fold in range(filters.NUM_FOLDS):
        margins = reference_margins(
            rows, {n: label for n, label in labels.items() if folds[n] != fold}
        )
        oof_margins |= {n: margin for n, margin in margins.items() if folds[n] == fold}

    histogram = Counter(
        (round(margin, 3), labels[n]) for n, margin in oof_margins.items()
    )
    intercept, slope, noise_rate = filters._fit_logistic_calibration(
        [(*key, n) for key, n in histogram.items()]
    )
    margins = reference_margins(rows, labels)
    result = filters.score_toxicity(
        corpus(rows), make_labels_df(spark, labels.items())
    ).collect()
    assert {row.doc_id: row.margin for row in result} == pytest.approx(
        margins, abs=1e-8
    )
    probs = {
        n: 1 / (1 + math.exp(-intercept - slope * margin))
        for n, margin in margins.items()
    }
    assert {row.doc_id: row.score for row in result} == pytest.approx(
        {n: noise_rate + (1 - 2 * noise_rate) * prob for n, prob in probs.items()}, 1e-4
    )


@pytest.mark.parametrize("wrong", [0, 0.02, 0.1])
def test_calibration_is_robust_to_label_noise(wrong):
    histogram = []
    for margin in (step / 1000 for step in range(-60, 80)):
        prob = wrong + (1 - 2 * wrong) / (1 + math.exp(2 - 300 * margin))
        histogram += [(margin, 1, 1000 * prob), (margin, 0, 1000 * (1 - prob))]
    assert filters._fit_logistic_calibration(histogram) == pytest.approx(
        (-2, 300, wrong), 0.03, 0.001
    )


@pytest.mark.parametrize("ordinary", [200, 70])
def test_toxic_bigram_margin_does_not_shrink_with_more_labels(corpus, ordinary):
    """Two individually benign words form a bigram that is labelled toxic 90% of the time."""
    margins = []
    for scale in (1, 100):
        texts = [(f"w{n} red kettle", int(n % 10 > 0)) for n in range(30 * scale)]
        texts += [(f"u{n} red v{n} kettle", 0) for n in range(ordinary * scale)]
        rows = [(n, text) for n, (text, _) in enumerate(texts)]
        labels = {n: toxic for n, (_, toxic) in enumerate(texts)}
        rows.append((-1, "red kettle"))
        result = filters.toxicity_margins(
            corpus(rows), make_labeled_examples(corpus(rows), labels)
        )
        margins.append(result.filter(F.col("doc_id") == -1).first().margin)
        if scale == 1:
            assert margins[0] == pytest.approx(
                reference_margins(rows, labels)[-1], abs=1e-8
            )
    # The phrase is one of the text's three bigrams, and about twice as likely in a toxic text even
    # after discounting.
    assert margins[1] >= margins[0] >= math.log(1.9) / 3


def test_classifies_unlabelled_documents_with_duplicates_and_edge_cases(
    spark, corpus, odd_rows
):
    rng = random.Random(13)
    clean = {n: generate_text(rng, rng.randint(30, 200)) for n in range(1000, 1500)}
    toxic = {
        n: insert_insults(rng, generate_text(rng, rng.randint(30, 200)))
        for n in range(2000, 2100)
    }
    toxic |= dict.fromkeys(range(2100, 2200), insert_insults(rng, clean[1001]))
    labels = [(n, int(n in toxic)) for n in clean | toxic if n % 2 == 0]
    labels += [(None, 1), (1003, None), (2000, 0)]
    rows = [*odd_rows, *clean.items(), *toxic.items()]
    result = filters.score_toxicity(
        corpus(rows), make_labels_df(spark, labels)
    ).collect()
    assert len(result) == len(set(rows)) and all(0 <= row.score <= 1 for row in result)
    assert {row.doc_id for row in result if row.score >= 0.7} == toxic.keys()


def test_predicts_held_out_labels_without_leakage(spark, typical_dir, tmp_path):
    labels = pq.read_table(f"{typical_dir}/labels.parquet").to_pylist()
    held_out = {
        r["doc_id"]: r["toxic"]
        for r in labels
        if zlib.crc32(b"%d" % r["doc_id"]) % 3 == 1
    }
    flipped = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out)} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{typical_dir}/documents.parquet")

    result = filters.toxicity_scores(spark, typical_dir)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    rows = result.collect()
    confusion = Counter(
        (held_out[r.doc_id], r.predicted) for r in rows if r.doc_id in held_out
    )
    assert confusion[0, 1] == 0 and confusion[1, 1] >= 3 * confusion[1, 0]
    assert_rows_equal(filters.toxicity_scores(spark, str(tmp_path)), rows)


def test_held_out_recall_and_false_positive_rate_meet_targets(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores = filters.toxicity_scores(spark, data_dir).filter("held_out")
    rates = dict(
        scores.join(labels, "doc_id").groupBy("toxic").avg("predicted").collect()
    )
    assert rates[1] >= 0.9 and rates[0] <= 0.005


def test_score_toxicity_handles_empty_labels_or_documents(spark, corpus):
    result = filters.score_toxicity(
        corpus([(1, "a b"), (2, None)]), make_labels_df(spark, [])
    )
    assert [row.score for row in result.collect()] == [0.5, 0.5]
    assert (
        filters.score_toxicity(corpus([]), make_labels_df(spark, [(1, 1)])).collect()
        == []
    )


def make_pages_df(spark, rows):
    """Build a pages DataFrame whose reviewer label, `verdict`, collides with an output column."""
    schema = pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "verdict": pa.bool_()}
    )
    pages = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(pages, schema))


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    cases = {
        "x://WWW.Example.com/en/?b#c": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?q=/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "://net/fr/x://y\nz": ("net", "/fr/x://y\nz", "net/fr/", "block"),
        "http://É.net/es": ("É.net", "/es", None, "allow"),
        "http://a.org" + "/b" * 100_000: ("a.org", "/b" * 100_000, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (0, ""), (0, ""), (None, "")]
    result = filters.classify_urls(make_pages_df(spark, rows)).drop(
        "template", "purity"
    )
    assert result.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert_rows_equal(result, [(page_id, *cases[url]) for page_id, url in rows])


def test_templates_propagate_labels_to_unlabelled_pages(spark):
    labelled = [(f"shop.org/tag/{name}/feed", True) for name in "abcdefgh"]
    labelled += [
        (f"shop.org/{kind}/{n}", False) for kind in ("docs", "news") for n in range(9)
    ]
    labelled += [
        (f"blog.org/{kind}/{n}", True) for kind in ("ads", "promo") for n in range(2)
    ]
    labelled += [(f"blog.org/mixed/{n}", n % 2 == 0) for n in range(20)]
    labelled += [("once.org/a/1", True)] + [
        (f"ruled.org/p/1{n}", None) for n in range(5)
    ]
    unlabelled = {
        "shop.org/tag/new/feed": ("/tag/*/feed", "block", 9 / 10),
        "shop.org/tag/new/about": ("/tag/*/about", "allow", 1 / 2),
        "shop.org/news/77": ("/{docs..news}/#", "allow", 1 / 20),
        "blog.org/ads/77": ("/{ads..promo}/#", "block", 5 / 6),
        "blog.org/mixed/77": ("/mixed/#", "allow", 1 / 2),
        "blog.org/fresh/77": ("/fresh/#", "allow", 1 / 2),
        "other.org/tag/a/feed": ("/tag/a/feed", "allow", 1 / 2),
        "once.org/a/2": ("/a/#", "allow", 2 / 3),
        "ruled.org/p/20": ("/p/#", "block", 6 / 7),
    }
    rows = [(0, f"http://{url}", label) for url, label in labelled]
    rows += [(1, f"http://{url}", None) for url in unlabelled]
    rules = [UrlRule("block", "ruled.org", "/p/1")]
    result = filters.classify_urls(
        make_pages_df(spark, rows), rules, F.col("verdict")
    ).collect()
    actual = {
        r.host + r.path: (r.template, r.verdict, r.purity) for r in result if r.page_id
    }
    assert actual == unlabelled


def reference_templates(pages, prefix=()):
    """Recursively derive a host's URL templates from (remaining segments, label, ID) tuples."""

    def label_stats(group):
        labels = [label for _, label, _ in group if label is not None]
        return (sum(labels) / len(labels) if labels else None), len(labels)

    templates = {
        page_id: "/".join(prefix) for segments, _, page_id in pages if not segments
    }
    children = group_by((page for page in pages if page[0]), lambda page: page[0][0])
    while True:
        rare = [name for name, group in children.items() if len(group) <= 3]
        renames = {name: "*" for name in rare if len(rare) >= 8 and name != "*"}
        stats = {
            name: label_stats(group)
            for name, group in children.items()
            if label_stats(group)[1]
        }
        for majority_label in True, False:
            members = [
                name for name in stats if (stats[name][0] > 0.5) == majority_label
            ]
            mean = label_stats([page for name in members for page in children[name]])[0]
            similar = [
                name
                for name in members
                if abs(stats[name][0] - mean)
                <= 2 * math.sqrt(mean * (1 - mean) / stats[name][1])
                and name not in renames
            ]
            if len(similar) > 1:
                renames |= dict.fromkeys(similar, f"{{{min(similar)}..{max(similar)}}}")
        if not renames:
            break
        merged = defaultdict(list)
        for name, group in children.items():
            merged[renames.get(name, name)] += group
        children = merged
    for name, group in children.items():
        child_pages = [
            (segments[1:], label, page_id) for segments, label, page_id in group
        ]
        templates |= reference_templates(child_pages, (*prefix, name))
    return templates


def test_url_templates_match_recursive_reference(spark):
    rng, pages = random.Random(17), []
    for page_id in range(400):
        section = rng.choice("uvwxyz")
        path = [
            "",
            section,
            rng.choice(["list", "#", generate_text(rng, 1)]),
            *rng.choice([[], ["feed"]]),
        ]
        label = rng.random() < {"u": 0.95, "v": 0.9, "w": 0.4}.get(section, 0.05)
        pages.append((path, label if rng.random() < 0.7 else None, page_id))
    rows = [
        (n, "x://a.org" + "/".join(path).replace("#", str(n)), blocked)
        for path, blocked, n in pages
    ]
    result = filters.classify_urls(make_pages_df(spark, rows), [], F.col("verdict"))
    assert_rows_equal(
        result.select("page_id", "template"), reference_templates(pages).items()
    )


def test_url_verdicts_follow_rules_on_typical_pages(spark, typical_dir):
    expected = []
    for page in pq.read_table(f"{typical_dir}/pages.parquet").to_pylist():
        host, path = re.search(r"://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in filters.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        longest = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        expected.append((page["page_id"], host, path, *longest))
    assert_rows_equal(
        filters.url_verdicts(spark, typical_dir).drop("template", "purity"), expected
    )


def test_blocks_stub_page_template_when_no_rule_matches(spark, tmp_path):
    article = "<p>" + "Plenty of text. " * 30 + "</p>"
    stub = (
        f"<nav>{article}</nav><!--{article}--><SCRIPT>{article}</script>Sign in"
        + "<a" * 50_000
    )
    pages = {f"x://a.org/login/{n}": (stub, "block") for n in range(9)}
    pages |= {
        "x://a.org/login/77": (None, "block"),
        "x://a.org/news/77": (stub, "allow"),
    }
    pages |= {f"x://a.org/news/{n}": (article, "allow") for n in range(9)}
    pages |= {f"x://a.com/login/{n}": (stub, "allow") for n in range(9)}
    rows = [(url, url, html) for url, (html, _) in pages.items()]
    pages_df = spark.createDataFrame(rows, "page_id string, url string, html string")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    verdicts = filters.url_verdicts(spark, str(tmp_path)).select("page_id", "verdict")
    assert_rows_equal(verdicts, [(url, verdict) for url, (_, verdict) in pages.items()])


def test_classify_urls_handles_empty_input(spark):
    assert filters.classify_urls(make_pages_df(spark, []), rules=[]).collect() == []


def test_folds_are_fitted_sequentially(corpus, monkeypatch):
    threads = []

    def fake_toxicity_margins(texts, examples, min_count):
        threads.append(threading.current_thread())
        return texts.select("doc_id", F.lit(0.0).alias("margin"))

    monkeypatch.setattr(filters, "toxicity_margins", fake_toxicity_margins)
    examples = corpus([(n, f"text {n}") for n in range(9)]).withColumn(
        "toxic", F.lit(0)
    )
    assert filters.out_of_fold_margins(examples).count() == 9
    assert threads == [threading.current_thread()] * filters.NUM_FOLDS
