"""Generate training examples for an unlabeled corpus by inserting synthetic PII between its words.

Hard negatives such as versions, prices and dates are also inserted so that the tagger learns to
ignore them. All values are randomly generated rather than taken from real people.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from coread.llm.pii.patterns import Span, luhn_remainder
from coread.llm.pii.segments import ANCHOR_REGEX, CUES, KEY_PREFIXES, TITLES
from coread.llm.pii.semi_markov import Example

N_EXAMPLES = 4000

# In a template, « and » delimit the entity. # is a digit, N a nonzero digit, and ^ an uppercase letter. Placeholders in braces
# are filled by `_ExampleGenerator`; a numeric suffix sets the maximum length. Listing a template twice doubles its weight.
ENTITY_TEMPLATES = {
    "email": (
        "«{word}.{word}@{word}.{tld}»",
        "«{word}##@{word}#.{word}.{tld}»",
        "«{word}.##@{word}#.{word}.{tld}»",
        "«{word}@{word}.{tld}»",
        "mail: «{word}_{word}@{word}-{word}.{tld}»",
        "«{word} [at] {word} [dot] {tld}»",
        "«{word}.{word} [at] {word} [dot] {tld}»",
        "«{word}(at){word}.{tld}»",
        "«{word} (at) {word} (dot) {tld}»",
    ),
    "ip": (
        "«{byte}.{byte}.{byte}.{byte}»",
        "«{byte}.{byte}.{byte}.{byte}»",
        "from «{byte}.{byte}.{byte}.{byte}»",
        "«{byte}.{byte}.{byte}.{byte}»:N###",
        "«2###:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}»",
        "«2###:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}»",
    ),
    "card": (
        "«N###############»",
        "«N### #### #### ####»",
        "«N###-####-####-####»",
        "«3### ###### #####»",
        "card «N###############»",
        "«3##############»",
        "«N###.####.####.####»",
    ),
    "phone": (
        "«+N (###) ###-####»",
        "«+N (###) ###-####»",
        "«+N# ## #### ####»",
        "«+N-###-###-####»",
        "«(N##) ###-####»",
        "«N##-###-####»",
        "«N##.###.####»",
        "«+N##########»",
        "tel «0## ### ####»",
        "«0# ## ## ## ##»",
        "call «N##-####»",
        "phone: «0##########»",
        "«+N# # ## ## ## ##»",
        "«+N ### ### ####»",
    ),
    "account": (
        "«N###############»",
        "«################»",
        "«N### #### #### ####»",
        "account «N#########»",
        "IBAN «^^## #### #### #### #### ##»",
        "«^^## #### #### #### #### ##»",
        "IBAN «^^####################»",
    ),
    "ssn": ("«###-##-####»", "«###-##-####»", "SSN «###-##-####»", "SSN: «#########»"),
    "secret": (
        'token = "«{hex40}»"',
        'token = "«{hex40}»"',
        "api_key=«{mixed40}»",
        'secret: "«{mixed40}»"',
        "Bearer «{mixed64}»",
        "password: «{word}##»",
        "password is «{mixed12}»",
        "password = '«{Word}#{word}»'",
        "key «sk-{mixed40}»",
        "«{word}_{mixed40}»",
        "key = «^^^^#^^#^^^^^##^^^^^»",
        "password=«{hex24}»",
        "«{prefix}^^^#^^^^^^^#^^^^»",
        "«{prefix}^^^^^^^^^^^^^^^^»",
        "{setting}: «{word}{word}»",
        "{setting}=«{word}»",
        '{setting} = "«{word}{word}»"',
        '{setting}: "«{letters32}»"',
        "{setting}=«{letters32}»",
        "Bearer «{letters32}»",
    ),
    "name": (
        "{title}. «{Word}»",
        "{title}. «{Word} {Word}»",
        "{title} «{Word} {Word}»",
        "{title} «{Word}»",
        "my name is «{Word} {Word}»",
        "Name: «{Word} {Word}»",
        "{title}. «{Word} {Word}-{Word}»",
    ),
    "address": (
        "«N# {Word} {street}»",
        "«N## {Word} {Word} {street}»",
        "at «N### {Word} {street}»",
        "«N## {Word} {street}»",
        "«N {Word} {street}»",
        "«N# rue {Word}»",
        "«Calle {Word} N#»",
    ),
    "birthday": (
        "born «19##-0N-1#»",
        "born on «1#/0N/19##»",
        "born on «19##-0N-2#»",
        "DOB: «0N/2#/19##»",
        "birth: «1#.0N.19##»",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "N",
    "N#",
    "N##",
    "N###",
    "N####",
    "N#####",
    "in 19##",
    "20##",
    "N.#",
    "version N.#",
    "Version N.#.",
    "^^ N.#",
    "version N",
    "vN.#.##",
    "N.##.#",
    "$N#.##",
    "N,###",
    "N#,###,###",
    "N#%",
    "1#:##",
    "0#:##:##",
    "20##-0N-1#",
    "on 1#/0N/20##",
    "on 20##-0N-2#",
    "19##-20##",
    "pages N#-N##",
    "N# {word}",
    "N## {Word}",
    "N# {Word} {Word}",
    "{Word} N#",
    "{Word} N, 20##",
    "(19##)",
    "[N#]",
    "ISBN 978-#-###-#####-#",
    "ISBN 978##########",
    "order N#######",
    "N#th",
    "^^N#",
    "{word}N",
    "N#kg",
    "commit {hex40}",
    "@{word}",
    "N + N# = N#",
    "+N#",
    "N###.N##.N###.#",
    "3##.4##.N#.5##",
    "N.#.#.#.#",
    "the name {word}",
    "name of {Word}",
    "name is {word}",
    "name. {Word}",
    "password {word}",
    "password. {Word}",
    "password is {word} {word}",
    "N# ^^^^^^^^^^^^^^^^^^",
    "name ^^^^^^^^^^^^^^^^^^",
    "{cue} {word}",
    "the {cue} {word} {word}",
    "{cue}, {word}",
    "{setting}. {Word}",
)
PLACEHOLDER_VALUES = {
    "byte": tuple(map(str, range(256))),
    "tld": ("com", "de", "edu", "fr", "net", "org"),
    "title": TITLES,
    "cue": tuple(map(str.lower, CUES)),
    "setting": ("api_key", "passwd", "password", "secret", "token"),
    "prefix": KEY_PREFIXES,
    "street": (
        "Ave",
        "Avenue",
        "Boulevard",
        "Drive",
        "Lane",
        "Rd",
        "Road",
        "St",
        "Street",
        "Way",
    ),
}
# Filler words used as context in addition to the corpus words.
COMMON_WORDS = (
    "The report was sent to us by one of them, and it is not yet clear what they will do with it. Please write or call "
    "if you have any questions. We are on our way home from work, as he said. She has more than that for now."
).split()

_PLACEHOLDER_PATTERN = re.compile(
    r"\{([A-Za-z]+)([0-9]*)\}|[#^]|(?<![A-MO-Z])N(?![a-z]{3})"
)
_ALPHABETS = {
    "#": string.digits,
    "N": string.digits[1:],
    "^": string.ascii_uppercase,
    "hex": string.hexdigits[:16],
    "letters": string.ascii_letters,
    "mixed": string.ascii_letters + string.digits,
}


def generate_synthetic_examples(
    corpus_words: Sequence[str] = (), n_examples: int = N_EXAMPLES, seed: int = 0
) -> list[Example]:
    """Generate short labeled texts that mix consecutive corpus words with a few entities and hard negatives."""
    generator = _ExampleGenerator(
        [word for word in corpus_words if not re.search(ANCHOR_REGEX, word)]
        or COMMON_WORDS,
        Random(seed),
    )
    return [generator.example() for _ in range(n_examples)]


class _ExampleGenerator:
    def __init__(self, words: Sequence[str], rng: Random) -> None:
        self._words, self._rng = words, rng
        self._plain_words = [
            word.lower()
            for word in (*words, *COMMON_WORDS)
            if word.isalpha() and len(word) > 1
        ]

    def example(self) -> Example:
        rng, text, spans = self._rng, self._prose(), []
        for _ in range(rng.randint(1, 3)):
            kind = rng.choice(list(ENTITY_TEMPLATES)) if rng.random() < 0.6 else None
            prefix, *entity_parts = re.split(
                "[«»]",
                _PLACEHOLDER_PATTERN.sub(
                    self._fill,
                    rng.choice(ENTITY_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES)),
                ),
            )
            text += prefix
            if entity_parts:
                value, suffix = entity_parts
                spans.append(Span(len(text), len(text) + len(value), kind))
                text += _with_check_digit(value, kind) + suffix
            text += (
                rng.choices([" ", ". ", ", ", "\n", ".\n", ") "], [12, 2, 2, 1, 1, 1])[
                    0
                ]
                + self._prose()
            )
        return text, spans

    def _prose(self) -> str:
        words = self._words if self._rng.random() < 0.7 else COMMON_WORDS
        start = self._rng.randrange(len(words))
        return "".join(
            f"{word} "
            for word in words[start : start + self._rng.choice([0, 1, 2, 2, 3, 3])]
        )

    def _fill(self, placeholder: re.Match[str]) -> str:
        name = placeholder[1] or placeholder[0]
        rng = self._rng
        if name in _ALPHABETS:
            max_length = int(placeholder[2] or 1)
            return "".join(
                rng.choices(
                    _ALPHABETS[name],
                    k=rng.randint(max_length - max_length // 3, max_length),
                )
            )
        word = rng.choice(PLACEHOLDER_VALUES.get(name, self._plain_words))
        return word.capitalize() if name == "Word" else word


def _with_check_digit(value: str, kind: str) -> str:
    """Adjust the last digit so that card numbers pass the Luhn check and account numbers fail it."""
    if kind not in ("card", "account"):
        return value
    check_digit = -luhn_remainder(re.sub(r"\D", "", value[:-1]) + "0") % 10
    validity_matches_kind = (int(value[-1]) == check_digit) == (kind == "card")
    return (
        value
        if validity_matches_kind
        else f"{value[:-1]}{(check_digit + (kind != 'card')) % 10}"
    )
