"""Tests for tokenization, word ranking, title similarity and topic modelling."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from reelchatter import schemas
from reelchatter.functions import segmentation
from reelchatter.operators import similarity, topics, word_graph
from reelchatter.operators.tokens import Tokenizer
from reelchatter.plans import words as plans
from reelchatter.plans.shared_sql import WORDS_CTE
from tests import brute_force
from tests.support import assert_rows, comments, read_input_rows, collect_rows, table

# Han letters, a Han symbol, other letters, whitespace, a control character, a combining mark and emoji.
ALPHABET = "好看哈𠮷⺀a4_ \u00a0\x1f\u0301!🎂"
LEXICON_STRATEGY = st.dictionaries(
    st.text("好看哈", min_size=1, max_size=4)
    | st.text(ALPHABET, min_size=1, max_size=3),
    st.integers(1, 50),
    max_size=12,
)
TEXT_BATCH_STRATEGY = st.lists(
    st.text("好看哈", max_size=12) | st.text(ALPHABET, max_size=20), max_size=6
)

LEXICON = {"好看": 5, "好看吗": 1, "真的": 9, "4K画面": 1, "的": 20}
WORD_COUNTS_SCHEMA = "title_key string, word string, occurrences bigint"


def dictionary(lexicon):
    entries = pa.table(
        {
            "word": pa.array(lexicon, pa.string()),
            "frequency": pa.array(lexicon.values(), pa.int64()),
        }
    )
    total_frequency = sum(lexicon.values()) or 1
    return segmentation.Dictionary(
        entries, total_frequency, segmentation.character_kinds()
    )


def tokenizer(spark, **options):
    stop_words_df = table(spark, schemas.STOP_WORDS, [("真的",), ("the",)])
    return Tokenizer(
        table(spark, schemas.LEXICON, LEXICON.items()), stop_words_df, **options
    )


def assert_optimal_segmentation(text, tokens, score, lexicon, total_frequency):
    assert "".join(tokens) == "".join(regex.findall(r"\p{Han}", text))
    assert all(len(token) == 1 or token in lexicon for token in tokens)
    log_prob = sum(
        math.log(lexicon.get(token, 1) / total_frequency) for token in tokens
    )
    max_log_prob = brute_force.best_log_probability(text, lexicon, total_frequency)
    assert math.isclose(score, log_prob, abs_tol=1e-9) and math.isclose(
        score, max_log_prob, abs_tol=1e-9
    )


@settings(max_examples=300, deadline=None, database=None)
@given(TEXT_BATCH_STRATEGY, LEXICON_STRATEGY)
def test_longest_match_equals_brute_force(texts, lexicon):
    segmenter = segmentation.LongestMatchSegmenter(
        pa.array(texts, pa.string()), dictionary(lexicon)
    )
    assert segmenter.tokens(1).to_pylist() == [
        brute_force.tokens(text, lexicon) for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(TEXT_BATCH_STRATEGY, LEXICON_STRATEGY)
def test_most_likely_split_equals_brute_force(texts, lexicon):
    splits = segmentation.most_likely_split(
        pa.array(texts, pa.string()), dictionary(lexicon)
    )
    for text, split in zip(texts, splits.to_pylist(), strict=True):
        assert_optimal_segmentation(
            text, *split.values(), lexicon, sum(lexicon.values()) or 1
        )


def test_tokenize_most_likely_segments_stored_comments_optimally(spark, data_dir):
    lexicon = {
        row["word"]: row["frequency"]
        for row in read_input_rows(data_dir, "word_lexicon")
    }
    texts = {
        row["id"]: row["content"] for row in read_input_rows(data_dir, "timed_comments")
    }
    actual = collect_rows(plans.tokenize_most_likely(spark, data_dir))
    total_frequency = sum(lexicon.values())
    assert [row[0] for row in actual] == sorted(texts)
    for comment_id, tokens, score in actual:
        assert_optimal_segmentation(
            texts[comment_id], tokens, score, lexicon, total_frequency
        )


@pytest.mark.parametrize(
    "options", [{}, {"max_broadcast": 0}], ids=["broadcast", "joined"]
)
def test_tokens_and_words_with_broadcast_or_joined_lexicon(spark, options):
    text = "真的好看吗！！The the 4K画面 a4K画面"
    comments_df = comments(spark, text, text, "", None, "\u3000")
    text_tokenizer = tokenizer(spark, **options)
    tokens = ["真的", "好看吗", "！！", "The", "the", "4K画面", "a4K", "画", "面"]
    words = ["好看吗", "The", "4K画面", "a4K"]
    actual = collect_rows(
        text_tokenizer.with_words(text_tokenizer.with_tokens(comments_df)),
        "id",
        "tokens",
        "words",
    )
    assert actual == [
        (1, tokens, words),
        (2, tokens, words),
        (3, [], []),
        (4, [], []),
        (5, [], []),
    ]


def test_word_ranks_match_reference_after_ten_iterations(spark):
    comments_df = comments(
        spark,
        "aa bb the cc cc aa",
        "bb aa dd",
        "ee",
        {"title_key": "u", "content": "aa ff"},
    )
    adjacency = {
        "aa": ["bb", "bb", "cc", "dd"],
        "bb": ["aa", "aa", "cc"],
        "cc": ["aa", "bb"],
    }
    adjacency["dd"] = ["aa"]
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(10):
        scores = {
            word: 0.15
            + 0.85
            * sum(scores[neighbor] / len(adjacency[neighbor]) for neighbor in neighbors)
            for word, neighbors in adjacency.items()
        }
    actual_df = word_graph.compute_word_rank(
        word_graph.build_cooccurrence_edges(comments_df, tokenizer(spark))
    )
    expected = [("t", *entry) for entry in scores.items()]
    assert_rows(actual_df, [*expected, ("u", "aa", 1), ("u", "ff", 1)])


def assert_nearest_neighbors(actual, counts):
    """Assert scores match TF-IDF cosine similarity and sum to at least 97% of the exact top-5 total."""
    titles = sorted({title for title, _, _ in counts})
    counts_by_word = defaultdict(lambda: np.zeros(len(titles)))
    for title, word, occurrences in counts:
        counts_by_word[word][titles.index(title)] = occurrences
    vectors = np.array(
        [
            tf * np.log(len(titles) / np.count_nonzero(tf))
            for tf in counts_by_word.values()
        ]
    ).T
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    cosines = vectors @ vectors.T * (1 - np.eye(len(titles)))
    for title, title_cosines in zip(titles, cosines):
        rows = [row[1:] for row in actual if row[0] == title]
        expected = [title_cosines[titles.index(neighbor)] for _, neighbor, _ in rows]
        assert [rank for rank, _, _ in rows] == list(
            range(1, min(5, (title_cosines > 0).sum()) + 1)
        )
        assert [score for _, _, score in rows] == pytest.approx(expected)
        assert expected == pytest.approx(sorted(expected, reverse=True))
    assert sum(row[-1] for row in actual) >= 0.97 * np.sort(cosines)[:, -5:].sum()


def test_similar_titles_are_approximate_nearest_neighbors(spark, data_dir):
    counts = collect_rows(plans.word_frequencies(spark, data_dir))
    assert_nearest_neighbors(
        collect_rows(plans.similar_titles(spark, data_dir)), counts
    )


def test_finds_neighbors_not_top_ranked_for_any_word(spark):
    rng = np.random.default_rng(7)
    counts = [
        (f"t{title}", f"w{word}", int(rng.integers(1, 4)))
        for title in range(150)
        for word in rng.choice(30, 8, replace=False)
    ]
    counts += [(f"t{title}", "everywhere", 1) for title in range(152)] + [
        ("t151", "own", 1)
    ]
    neighbors_df = similarity.find_similar_titles(
        table(spark, WORD_COUNTS_SCHEMA, counts)
    )
    assert_nearest_neighbors(collect_rows(neighbors_df), counts)


@pytest.mark.parametrize("titles, sizes", [(4_000, ()), (60, (1, 1))])
def test_finds_exact_nearest_neighbors_with_shared_vocabulary(spark, titles, sizes):
    rng = np.random.default_rng(7)
    occurrences = np.zeros((titles, 30), int)
    for title_counts in occurrences:
        title_counts[rng.choice(30, 8, replace=False)] = rng.integers(1, 4, 8)
    counts = [
        (str(t), f"w{w}", int(occurrences[t, w])) for t, w in np.argwhere(occurrences)
    ]
    vectors = occurrences * np.log(titles / np.count_nonzero(occurrences, axis=0))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)

    actual = np.zeros((titles, 5))
    neighbors_df = similarity.find_similar_titles(
        table(spark, WORD_COUNTS_SCHEMA, counts), 5, *sizes
    )
    for title, rank, neighbor, score in collect_rows(neighbors_df):
        assert math.isclose(score, cosines[int(title), int(neighbor)])
        actual[int(title), rank - 1] = score
    expected = -np.sort(-cosines)[:, :5]
    assert actual.sum() / expected.sum() == pytest.approx(1)
    assert np.allclose(actual, expected, rtol=0, atol=1e-9)


def test_topic_model_separates_disjoint_vocabularies(spark):
    counts = [
        (theme, episode, f"{theme}{word}", 5 + (episode + word) % 4)
        for theme in ("food", "music")
        for episode in range(10)
        for word in range(10)
    ]
    schema = "title_key string, episode int, word string, occurrences bigint"
    fitted_topics = topics.fit_topics(
        table(spark, schema, [*counts, ("odd", 1, "once", 1)]), k=2
    )
    assert sum(row[-1] for row in collect_rows(fitted_topics.mixes)) == pytest.approx(
        21
    )
    theme_counts = {
        topic: Counter(word[:-1] for word in top_words)
        for topic, top_words in collect_rows(fitted_topics.words, "topic", "top_words")
    }
    dominant_topics = collect_rows(
        fitted_topics.mixes.where("share > 0.9"), "title_key", "topic"
    )
    assert len(dominant_topics) == 20
    assert all(theme_counts[topic] == {theme: 10} for theme, topic in dominant_topics)
    assert collect_rows(topics.fit_topics(table(spark, schema, [])).mixes) == []


def test_topic_shares_sum_to_one_for_every_episode_with_words(spark, data_dir, duck):
    shares = defaultdict(list)
    distinct_top_words = set()
    for title, episode, _, share, top_words in collect_rows(
        plans.episode_topics(spark, data_dir)
    ):
        shares[title, episode].append(share)
        distinct_top_words.add(tuple(top_words))
    episodes_with_words = duck.sql(
        f"WITH RECURSIVE {WORDS_CTE} SELECT DISTINCT title_key, episode FROM words"
    )
    assert set(shares) == set(episodes_with_words.fetchall())
    assert np.allclose(np.sum(list(shares.values()), axis=1), 1)
    assert [len(top_words) for top_words in distinct_top_words] == [10] * 10
