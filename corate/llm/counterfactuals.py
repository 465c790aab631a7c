"""Counterfactual sentence generation by identity term substitution."""

import re
from collections.abc import Iterator

IdentityGroups = tuple[tuple[str, ...], ...]

# Lowercase identity terms. Terms in the same group are interchangeable in a sentence.
IDENTITY_GROUPS: IdentityGroups = tuple(
    tuple(group.split())
    for group in (
        "gay lesbian bisexual queer straight homosexual heterosexual transgender trans nonbinary",
        "muslim christian jewish hindu buddhist sikh catholic protestant atheist",
        "muslims christians jews hindus buddhists sikhs catholics protestants atheists",
        "black white asian african european latino latina hispanic arab indigenous",
        "american mexican chinese indian japanese nigerian russian turkish",
        "woman man girl boy",
        "women men girls boys gays lesbians immigrants refugees foreigners",
        "female male",
        "blind deaf disabled autistic elderly",
        "frauen männer schwule lesben muslime juden christen ausländer flüchtlinge",
        "femmes hommes homosexuels lesbiennes musulmans juifs chrétiens immigrés réfugiés",
        "mujeres hombres gais lesbianas musulmanes judíos cristianos inmigrantes refugiados",
    )
)

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W_]+")


def generate_counterfactuals(
    text: str, groups: IdentityGroups
) -> Iterator[tuple[str, list[str]]]:
    """Yield ``(sentence, counterfactuals)`` for each identity term in each sentence.

    The term is replaced by every other term in its group, and omitted once to provide a neutral
    variant. Sentences are normalized to their distinct lowercase words.
    """
    alternatives = {term: (*group, "") for group in groups for term in group}
    if alternatives.keys().isdisjoint(_WORD.findall(text.lower())):
        return
    for sentence in _SENTENCE.findall(text.lower()):
        words = list(dict.fromkeys(_WORD.findall(sentence)))
        for i, word in enumerate(words):
            if word in alternatives:
                replacements = (term for term in alternatives[word] if term != word)
                variants = [
                    " ".join([*words[:i], term, *words[i + 1 :]])
                    for term in replacements
                ]
                yield " ".join(words), variants
