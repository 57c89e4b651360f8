"""Test language model scores against dictionary-based reference implementations."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from linkcast.llm.keyed_scores import score_texts
from linkcast.llm.language_models import ppm_model, unigram_model
from tests.llm.corpora import documents, split_words
from tests.support.tables import assert_same_rows


class ReferencePpm:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.steps(text):
                for start in range(order + 1):
                    self.followers[context[start:]][symbol] += 1

    def steps(self, text):
        data = b"\xff" * self.order + (text or "").encode().lower() + b"\xff"
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.followers.get(context[start:]):
                total = sum(
                    count for s, count in counts.items() if s not in excluded
                ) + len(counts)
                if symbol in counts:
                    return escape_prob * counts[symbol] / total
                escape_prob *= len(counts) / total
                excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        ngram_counts = Counter(self.steps(text)).items()
        return sum(
            count * math.log10(self.probability(*ngram))
            for ngram, count in ngram_counts
        )


def compute_unigram_scores(training_texts, texts):
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    for text in texts:
        frequencies = [counts[token] for token in [*split_words(text), None]]
        yield len(frequencies), sum(map(bool, frequencies)), sum(
            math.log10((c + 1) / denominator) for c in frequencies
        )


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra", "cabbage"], 2)
    for context in (b"ab", b"zb", b"zz"):
        assert sum(
            model.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, "ab"), (2, None)]])
def test_untrained_models_assign_uniform_probabilities(spark, rows):
    docs = documents(spark, rows)
    is_training = lit(False)
    models = {
        "words": unigram_model(docs, is_training)[0],
        "ppm": ppm_model(docs, is_training),
    }
    result = score_texts(docs, models).select("doc_id", "words.log10_p", "ppm.log10_p")
    assert_same_rows(
        result, [(i, 0.0, -(len(t or "") + 1) * math.log10(256)) for i, t in rows]
    )
