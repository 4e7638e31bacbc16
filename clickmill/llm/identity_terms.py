"""Identity term lists and counterfactual sentence generation by term substitution."""

import re
from collections.abc import Iterator, Sequence

# Groups of interchangeable terms. The first term in each is neutral, which anchors the others to
# the score of a sentence that mentions no identity group.
IDENTITY_GROUPS = tuple(
    tuple(terms.split())
    for terms in (
        """ordinary african american arab asian black white chinese european hispanic indian
        latino mexican atheist buddhist catholic christian hindu jewish muslim sikh bisexual gay
        heterosexual homosexual lesbian nonbinary queer straight trans transgender female male
        blind deaf disabled elderly""",
        """people africans americans arabs asians europeans indians latinos mexicans immigrants
        refugees atheists buddhists catholics christians hindus jews muslims sikhs gays lesbians
        men women boys girls""",
        "person man woman boy girl jew immigrant refugee",
    )
)

WORD_PATTERN = re.compile(r"\w+")

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


class IdentityTermSwapper:
    """Generates counterfactual sentences from groups of interchangeable lowercase terms."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_GROUPS):
        self.alternatives = {
            term: [other for other in group if other != term]
            for group in groups
            for term in group
        }

    def pairs(self, text: str) -> Iterator[tuple[set[str], set[str], float]]:
        """Yield (original words, counterfactual words, weight) for each term swap in each sentence.

        Each identity term is swapped with every alternative, and the weights for a term sum to 1.
        """
        for sentence in _SENTENCE_PATTERN.findall(text.lower()):
            words = set(WORD_PATTERN.findall(sentence))
            for term in words & self.alternatives.keys():
                for replacement in self.alternatives[term]:
                    yield words, words - {term} | {replacement}, 1 / len(
                        self.alternatives[term]
                    )
