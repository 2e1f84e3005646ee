from __future__ import annotations

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from cellcohort.llm import context_mixing, jobs
from cellcohort.llm.bit_mixer import ContextCounts, Mixer
from cellcohort.llm.context_mixing import ContextMixingModel
from cellcohort.llm.tables import read_table
from cellcohort.llm.word_counts import with_word_baseline
from cellcohort.runtime import create_small_dataframe
from tests.llm.corpus import make_edge_case_documents, prose
from tests.support import assert_same_rows, tuples

TRAINING_TEXTS = [prose(seed, 400) for seed in range(40)]


def tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_baseline(
    texts: list[str | None], training_texts: list[str | None]
) -> list[tuple]:
    counts = Counter(token for text in training_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
            math.fsum(
                math.log10((counts[token] + 0.5) / smoothed_total)
                for token in doc_tokens
            ),
        )
        for doc_tokens in map(tokens, texts)
    ]


def reference_ngrams(text: str | None, order: int) -> np.ndarray:
    data = b"\n" * order + b" ".join(tokens(text)[:-1]) + b"\n"
    windows = (data[start : start + order + 1] for start in range(len(data) - order))
    return np.array([int.from_bytes(window) for window in windows], np.uint64)


def reference_ngram_counts(texts: list[str], order: int) -> Counter:
    ngrams = [
        ngram for text in texts for ngram in reference_ngrams(text, order).tolist()
    ]
    return Counter(
        256**size + ngram % 256**size
        for ngram in ngrams
        for size in range(1, order + 2)
    )


def collect_model_counts(model) -> dict[int, int]:
    df = model.counts.selectExpr("context", "inline(followers)")
    return dict(tuples(df.selectExpr("context * 256 + byte", "n")))


def to_counts(counts: dict[int, int]) -> ContextCounts:
    return ContextCounts(
        np.array(list(counts), np.uint64), np.array(list(counts.values()))
    )


def make_text_df(spark, texts):
    return create_small_dataframe(spark, [(text,) for text in texts], "text string")


def score_texts(spark, model, texts) -> list:
    docs = create_small_dataframe(
        spark, list(enumerate(texts)), "place bigint, text string"
    )
    return [row.score for row in sorted(model.score(docs).collect())]


@pytest.fixture(scope="module")
def model(spark) -> ContextMixingModel:
    return ContextMixingModel.fit(make_text_df(spark, TRAINING_TEXTS))


@pytest.fixture(scope="module")
def counts(model) -> ContextCounts:
    return to_counts(collect_model_counts(model))


def test_bit_context_counts_match_reference(model, counts):
    def get_bit_contexts(key: int) -> list[int]:
        return [key >> shift for shift in range(8, 0, -1)]

    ngram_counts = reference_ngram_counts(TRAINING_TEXTS, model.order)
    expected = Counter()
    assert collect_model_counts(model) == ngram_counts
    for key, n in ngram_counts.items():
        expected.update({key >> shift: n for shift in range(8)})
    texts = [*TRAINING_TEXTS, prose(1, 300, "bb")]
    ngrams = np.unique(
        np.concatenate([reference_ngrams(text, model.order) for text in texts])
    )
    table, slots = counts.locate(ngrams, model.order)
    for size, order_slots in enumerate(slots, 1):
        keys = (256**size + ngram % 256**size for ngram in ngrams.tolist())
        assert table[order_slots].tolist() == [
            [
                [expected[2 * context], expected[2 * context + 1]]
                for context in get_bit_contexts(key)
            ]
            for key in keys
        ]


def test_unseen_contexts_do_not_collide_in_high_cardinality_corpus(spark):
    # Synthetic random letters with over a million distinct bit contexts.
    noise = "".join(Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=80_000))
    noise_model = ContextMixingModel.fit(make_text_df(spark, [noise]))
    # The last byte follows digits unseen in training, so only the order-0 context has counts.
    texts = [
        f"{number:05}{suffix}"
        for number in range(0, 100_000, 997)
        for suffix in ("", "0")
    ]
    bits = np.array([score.bits for score in score_texts(spark, noise_model, texts)])
    assert np.ptp(bits[1::2] - bits[::2]) < 1e-4


@pytest.mark.parametrize(("order", "broadcast_grams"), [(0, 5), (5, 0), (6, 300)])
def test_ngrams_over_broadcast_limit_fall_back_to_join(
    spark, monkeypatch, many_tasks, order, broadcast_grams
):
    monkeypatch.setattr(context_mixing, "BROADCAST_GRAMS", broadcast_grams)
    monkeypatch.setattr(context_mixing, "GRAMS_PER_SHARD", 2000)
    fitted_model = ContextMixingModel.fit(
        make_text_df(spark, TRAINING_TEXTS[:3]), order=order
    )
    mixer = Mixer(
        to_counts(reference_ngram_counts(TRAINING_TEXTS[:3], order)),
        order,
        fitted_model.parameters,
    )
    texts = [
        None,
        TRAINING_TEXTS[0],
        TRAINING_TEXTS[0],
        prose(77, 300),
        prose(1, 50, "cc"),
        "\0" * 50,
    ]
    expected = [mixer.cost(reference_ngrams(text, order)).sum() for text in texts]
    assert [
        score.bits for score in score_texts(spark, fitted_model, texts)
    ] == pytest.approx(expected)


def test_next_byte_probabilities_sum_to_one(model, counts):
    mixer = Mixer(counts, model.order, model.parameters)
    for context in (b"kalom", b"\n" * 5, b"zzzzz"):
        ngrams = int.from_bytes(context) * 256 + np.arange(256, dtype=np.uint64)
        assert np.exp2(-mixer.cost(ngrams)).sum() == pytest.approx(1, abs=1e-5)


def test_score_equals_sum_of_per_byte_costs(spark, model, counts, monkeypatch):
    monkeypatch.setattr(context_mixing, "CACHE_BITS", 6)
    monkeypatch.setattr(context_mixing, "BYTES_PER_STEP", 100)
    texts = [None, "A  b\n", prose(77, 300), "", "\0é", prose(77, 300)]
    mixer = Mixer(counts, model.order, model.parameters)
    small_cache_model = ContextMixingModel(
        spark, model.counts, model.order, model.parameters
    )
    for text, actual in zip(
        texts, score_texts(spark, small_cache_model, texts), strict=True
    ):
        costs = mixer.cost(reference_ngrams(text, model.order))
        expected = (len(costs), costs.sum(), costs.mean(), -costs.sum() * math.log10(2))
        assert tuple(actual) == pytest.approx(expected, rel=1e-5)


def test_training_lowers_cost_and_out_of_domain_text_costs_more(spark, model, counts):
    unseen_text = prose(500, 2000)
    in_domain_score, reversed_score, foreign_score = score_texts(
        spark, model, [unseen_text, unseen_text[::-1], prose(1, 300, "bb")]
    )
    untrained_cost = (
        Mixer(counts, model.order)
        .cost(reference_ngrams(unseen_text, model.order))
        .mean()
    )
    assert in_domain_score.bits_per_byte < min(1.7, 0.98 * untrained_cost)
    assert (
        min(reversed_score.bits_per_byte, foreign_score.bits_per_byte)
        > 3 * in_domain_score.bits_per_byte
    )


def test_sharded_training_is_accurate_and_independent_of_partitioning(
    spark, monkeypatch, many_tasks
):
    monkeypatch.setattr(context_mixing, "GRAMS_PER_SHARD", 4000)
    model_a, model_b = (
        ContextMixingModel.fit(make_text_df(spark, TRAINING_TEXTS).repartition(n))
        for n in (1, 3)
    )
    assert model_a.parameters == pytest.approx(model_b.parameters, abs=1e-9)
    assert score_texts(spark, model_a, [prose(500, 2000)])[0].bits_per_byte < 1.7


def test_score_documents_fits_only_on_training_fold(spark, odd_corpus):
    rows = make_edge_case_documents()
    held_out = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id, _ in rows
    ]
    texts = [text for _, text in rows]
    training_texts = [
        text
        for text, is_held_out in zip(texts, held_out, strict=True)
        if not is_held_out
    ]
    reference_scores = score_texts(
        spark, ContextMixingModel.fit(make_text_df(spark, training_texts)), texts
    )
    expected = [
        (row[0], is_held_out, *baseline, score.log10_probability, score.bits_per_byte)
        for row, is_held_out, baseline, score in zip(
            rows,
            held_out,
            reference_unigram_baseline(texts, training_texts),
            reference_scores,
        )
    ]
    assert any(held_out)
    assert_same_rows(jobs.score_documents(spark, odd_corpus), expected)


@pytest.mark.parametrize("broadcast_words", [0, 100])
def test_words_over_broadcast_limit_fall_back_to_join(
    spark, odd_corpus, broadcast_words
):
    docs = read_table(spark, odd_corpus, "documents")
    actual = with_word_baseline(
        docs, docs.filter("doc_id > 8"), broadcast_words=broadcast_words
    )
    rows = make_edge_case_documents()
    expected = reference_unigram_baseline(
        [t for _, t in rows], [t for doc_id, t in rows if (doc_id or 0) > 8]
    )
    assert_same_rows([row[-4:] for row in tuples(actual)], expected)


def test_empty_training_set_yields_eight_bits_per_byte(spark, empty_corpus):
    empty_df = make_text_df(spark, [])
    (score,) = score_texts(spark, ContextMixingModel.fit(empty_df), ["any text"])
    assert score.bits_per_byte == pytest.approx(8)
    assert_same_rows(
        with_word_baseline(make_text_df(spark, ["a b"]), empty_df), [(3, 0, 0, 0.0)]
    )
    assert jobs.score_documents(spark, empty_corpus).collect() == []
