"""Reference naive Bayes over unhashed title tokens, used to validate the category classifier."""

import math
import re
from collections import Counter, defaultdict

from hemwise.functions.text import WHITE_SPACE
from hemwise.models.category import NUM_FEATURES

LABELLED_SQL = "FROM study_titles WHERE title IS NOT NULL AND label_id IS NOT NULL"


def words(title):
    return re.findall(f"[^{WHITE_SPACE}]+", title)


class ReferenceNaiveBayes:
    """Multinomial naive Bayes trained on ``(title_id, title, label_id)`` rows."""

    def __init__(self, rows):
        self.titles = Counter()
        self.words = defaultdict(Counter)
        for _, title, label in rows:
            self.titles[label] += 1
            self.words[label].update(words(title))
        self.tokens = {label: counts.total() for label, counts in self.words.items()}

    def log_prior(self, label):
        return math.log(
            (self.titles[label] + 1) / (self.titles.total() + len(self.titles))
        )

    def predict(self, title):
        def score(label):
            denominator = self.tokens[label] + NUM_FEATURES
            likelihoods = (
                (self.words[label][word] + 1) / denominator for word in words(title)
            )
            return self.log_prior(label) + sum(map(math.log, likelihoods))

        return max(sorted(self.titles), key=score)

    def hits(self, rows):
        return sum(self.predict(title) == label for _, title, label in rows)
