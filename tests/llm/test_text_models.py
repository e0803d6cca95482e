import itertools
import math
from collections import Counter

import numpy as np
import pytest

from helpers_llm import ODD_TEXTS, documents, prose
from panelflow.llm import hidden_markov, language_id, line_crf, toxicity
from panelflow.llm.common import labelled_sample

ENGLISH = "the cat and the dog went to the house with a thing that was there "
GERMAN = "der hund und die katze gingen durch das haus mit einem ding und schliefen "


@pytest.fixture(scope="module")
def languages(spark):
    rows = [(i, ENGLISH * 3, "en") for i in range(20)] + [(i + 20, GERMAN * 3, "de") for i in range(10)] + [(99, None, "xx"), (98, "abc", None)]
    return language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_language_of_known_unseen_and_odd_texts(spark, languages):
    texts = ["the house was there", "katzenhaus hundeding schlief", ENGLISH.upper(), *ODD_TEXTS]
    found = [(r.lang_pred, r.score) for r in language_id.predict_language(documents(spark, texts), languages).orderBy("doc_id").collect()]
    assert [x[0] for x in found[:3]] == ["en", "de", "en"]
    assert [x[0] for x in found[3:7]] == ["und"] * 4 and found[10][0] == "und"
    assert all(0 <= s <= 1 for _, s in found)


def test_language_without_training_rows(spark, languages):
    empty = language_id.learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language_id.predict_language(documents(spark, ["abc", None]), empty).collect()} == {"und"}
    assert language_id.predict_language(documents(spark, []), languages).count() == 0


def test_forgotten_words_are_scored_again(languages):
    small, large = language_id.WordRows(languages, spare=2), language_id.WordRows(languages)
    words = ["hundehaus", "dogs", "things", "hundehaus", "katzen", "the"]
    assert np.allclose(small.mean_scores(words), large.mean_scores(words))


def test_forward_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(0)
    part = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(rng.uniform(0.1, 1, shape))
    model = hidden_markov.HiddenMarkovModel(part(3), part(3, 3), part(3, 5))
    sequences = [[0, 4, 2, 2], [1], [3, 3, 0]]
    got = hidden_markov.forward(model, np.concatenate(sequences), np.array([4, 1, 3]))
    likelihood, first, moves, emissions = hidden_markov.expected_counts(model, np.concatenate(sequences), np.array([4, 1, 3]))
    brute_moves = np.zeros((3, 3))
    for value, seq in zip(got, sequences):
        paths = {}
        for path in itertools.product(range(3), repeat=len(seq)):
            p = model.start[path[0]] * model.emit[path[0], seq[0]]
            for a, b, x in zip(path, path[1:], seq[1:]):
                p *= model.move[a, b] * model.emit[b, x]
            paths[path] = p
        total = sum(paths.values())
        assert math.isclose(value, math.log(total))
        for path, p in paths.items():
            for a, b in zip(path, path[1:]):
                brute_moves[a, b] += p / total
    assert math.isclose(likelihood, got.sum())
    assert np.allclose(moves, brute_moves) and math.isclose(first.sum(), 3) and math.isclose(emissions.sum(), 8)


def test_text_scores_against_a_plain_count(spark):
    texts = [prose(i, 80) for i in range(12)] + [t for t in ODD_TEXTS] + ["Known KNOWN known É é"]
    docs = documents(spark, texts + texts[:2])
    training = docs.where("doc_id % 3 > 0")
    rows = hidden_markov.score_texts(docs, training, states=2, frequent=0.01, first_texts=5, first_steps=3).collect()
    split = lambda t: ["".join(c.lower() if c < "\x80" else c for c in w) for w in (t or "").replace("\x0b", " ").split(" ") for w in w.split()] + [None]
    counts = Counter(w for i, t in enumerate(texts + texts[:2]) if i % 3 for w in split(t))
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(texts) + 2
    for r in rows:
        words = split((texts + texts[:2])[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), abs_tol=1e-6)
        assert r.score < 0


def test_states_are_fitted_to_all_texts_until_the_likelihood_stops_rising(spark):
    texts = documents(spark, [prose(i % 2, 60 + i, 12) for i in range(30)]).selectExpr("cast(text as binary) as text")
    known = hidden_markov.frequent_words(hidden_markov.count_tokens(texts), 0.001)
    vocabulary = spark.sparkContext.broadcast(known)
    texts = hidden_markov.encoded_texts(texts.selectExpr("true as chosen", "text"), vocabulary)
    start = hidden_markov.first_guess(known, 2)
    once, _ = hidden_markov.reestimate(texts, vocabulary, start)
    fitted = hidden_markov.fit(texts, vocabulary, start, 0.001)
    likelihood = lambda model: hidden_markov.reestimate(texts, vocabulary, model)
    better, reached = likelihood(fitted)
    assert reached > likelihood(once)[1]
    assert likelihood(better)[1] - reached <= 0.001 * known.total


def test_word_model_is_a_distribution(spark):
    docs = documents(spark, ["a b c a b", "a a d e", "b c f"])
    probes = documents(spark, ["a", "b", "c", "d", "e", "f", "unseen", ""])
    rows = hidden_markov.score_texts(probes, docs, states=2, frequent=0.15, first_texts=5, first_steps=2).orderBy("doc_id").collect()
    # One-word texts and the empty text can't exceed all the probability there is.
    assert sum(10 ** r.score for r in rows) < 1
    assert hidden_markov.score_texts(docs, docs.where("false")).count() == 3
    assert hidden_markov.score_texts(docs.where("false"), docs).count() == 0


# The labelled sentences below are made up to show the effect of identity terms.
def labelled(spark):
    rows = []
    for i in range(120):
        toxic = i % 2
        text = f"women are {'awful idiots' if i % 4 == 1 else 'loud'}" if toxic else "men are loud"
        rows.append((i, f"{text} {prose(i, 5)}", toxic))
    return spark.createDataFrame(rows + [(900, None, 1), (901, "", 0)], "doc_id long, text string, label int").selectExpr("doc_id", "text", "double(label) label")


def test_swapped_identity_terms_hardly_change_the_score(spark):
    probes = documents(spark, ["women are loud", "men are loud", "Idiots! awful", None, ""])
    gap = {}
    for pairing in (0.0, 10.0):
        model = toxicity.learn_toxicity(labelled(spark), pairing=pairing)
        s = [r.score for r in toxicity.score_toxicity(probes, model).orderBy("doc_id").collect()]
        gap[pairing] = abs(s[0] - s[1])
        assert s[2] > s[1] and s[3] == s[4]
    assert gap[10.0] < 0.05 and gap[0.0] > 0.5


def test_toxicity_without_both_labels(spark):
    model = toxicity.learn_toxicity(labelled(spark).where("false"))
    assert [r.score for r in toxicity.score_toxicity(documents(spark, ["abc"]), model).collect()] == [0.5]
    assert toxicity.score_toxicity(documents(spark, []), model).count() == 0


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    emission, move, lines = rng.normal(size=7), rng.normal(size=(2, 2)), np.array([3, 1, 3])
    good, pairs = line_crf.marginals(emission, lines, move)
    expected, both = np.zeros(7), np.zeros((2, 2))
    for at, n in ((0, 3), (3, 1), (4, 3)):
        weights = {y: math.exp(sum((2 * a - 1) * emission[at + i] / 2 for i, a in enumerate(y)) + sum(move[a, b] for a, b in zip(y, y[1:])))
                   for y in itertools.product((0, 1), repeat=n)}
        for y, w in weights.items():
            p = w / sum(weights.values())
            expected[at:at + n] += p * np.array(y)
            for a, b in zip(y, y[1:]):
                both[a, b] += p
    assert np.allclose(good, expected) and np.allclose(pairs, both)


def test_line_quality_separates_held_out_texts(spark):
    text = lambda i: prose(i, 60) if i % 2 else "\n".join("BUY | NOW | %%% " * 4 for _ in range(3))
    docs = documents(spark, [text(i) for i in range(60)] + ODD_TEXTS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(41, None)], "doc_id long, quality int")
    weights = line_crf.learn_line_quality(labelled_sample(docs, labels, "quality", 1000))
    rows = {r.doc_id: r for r in line_crf.score_line_quality(docs, weights).collect()}
    assert len(rows) == 60 + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows.values())
    assert all((rows[i].predicted == i % 2) for i in range(40, 60))
    nothing = line_crf.learn_line_quality(labelled_sample(docs, labels.where("false"), "quality", 10))
    assert {round(r.score, 6) for r in line_crf.score_line_quality(docs, nothing).collect()} == {0.5}
