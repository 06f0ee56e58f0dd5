"""Reference implementation of interpolated modified Kneser-Ney smoothing for tests."""

from collections import Counter, defaultdict

START, END, RARE = (object() for _ in range(3))


class ReferenceKneserNey:
    """A trigram language model trained on tokenized texts.

    With ``max_words``, singletons and words beyond that vocabulary size map to the ``RARE`` token.
    """

    def __init__(self, texts: list[list[str]], max_words: int | None = None):
        self.word_counts, cutoff = Counter(word for words in texts for word in words), 0
        if max_words:
            cutoff = sorted([*self.word_counts.values(), *[1] * (max_words + 1)])[
                -max_words - 1
            ]
        self.frequent = {
            word for word, count in self.word_counts.items() if count > cutoff
        }
        trigrams = Counter(
            trigram for words in texts for trigram in self.trigrams(words)
        )
        bigrams = Counter(trigram[1:] for trigram in trigrams)
        counts_by_order = [Counter(bigram[1:] for bigram in bigrams), bigrams, trigrams]
        self.discounts = [
            self._discounts(Counter(counts.values())) for counts in counts_by_order
        ]
        self._after = defaultdict(dict)
        for counts in counts_by_order:
            for ngram, count in counts.items():
                self._after[ngram[:-1]][ngram[-1]] = count

    @staticmethod
    def _discounts(count_of_counts: Counter) -> list[float]:
        if all(count_of_counts[count] for count in (1, 2, 3, 4)):
            scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            discounts = [
                n - (n + 1) * scale * count_of_counts[n + 1] / count_of_counts[n]
                for n in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def trigrams(self, words: list[str]) -> list[tuple]:
        tokens = [
            START,
            START,
            *(word if word in self.frequent else RARE for word in words),
            END,
        ]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.frequent) + 2)
        lower_order_prob = self.probability(ngram[1:])
        counts = self._after.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram) - 1]
        count = counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(counts.values())
