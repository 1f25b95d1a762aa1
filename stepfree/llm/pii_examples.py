"""Training data for the PII tagger: synthetic PII and hard negatives embedded in corpus text.

Template syntax: # is a digit, % a nonzero digit, ? an uppercase letter, ~ a hex digit, {word} a
lowercase word, {Word} a capitalized word, and {byte} an integer below 256. Text before a | is
context and is excluded from the entity span.
"""

import random
import re
import string
from collections.abc import Sequence

from stepfree.llm.pii_patterns import luhn_sum

TEMPLATES = {
    "email": [
        "{word}@{word}.com",
        "{word}.{word}@{word}.org",
        "{word}_{word}##@{word}-{word}.co.uk",
        "{word}.##@{word}#.{word}.com",
        "{word}[at]{word}[dot]com",
        "{word} [at] {word} [dot] org",
        "{word} (at) {word}.net",
    ],
    "ip": [
        "{byte}.{byte}.{byte}.{byte}",
        "2~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
        "2001:~~~::~~~~:~~",
    ],
    "card": [
        "%###############",
        "%### #### #### ####",
        "%###-####-####-####",
        "3### ###### #####",
    ],
    "phone": [
        "+% (%##) ###-####",
        "+%# %# #### ####",
        "+%##########",
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "0% ## ## ## ##",
        "Tel. |0%## #######",
    ],
    "ssn": ["%##-##-####", "SSN: |%##-##-####"],
    "iban": [
        "??## #### #### #### #### ##",
        "??## ???? #### #### #### ##",
        "??####################",
    ],
    "birth_date": [
        "born |19##-0%-1#",
        "DOB: |0%/2#/19##",
        "date of birth: |1#.0%.19##",
    ],
    "address": [
        f"{number} {{Word}} {street}"
        for number in ("%#", "%##", "%###")
        for street in ("Street", "Avenue", "Road", "Lane")
    ],
    "name": [
        f"{title}. |{name}"
        for title in ("Mr", "Mrs", "Ms", "Dr")
        for name in ("{Word}", "{Word} {Word}")
    ],
}
HARD_NEGATIVES = {
    "amounts": [
        "%",
        "%#",
        "%##",
        "%####",
        "%#######",
        "%,###,###",
        "$%#.##",
        "%#.# kg",
    ],
    "versions": [
        "version %",
        "Version %.#",
        "v%.#.##",
        "?? ??-?? %.#",
        "9##.{byte}.4##.{byte}",
    ],
    "citations": ["(19##)", "[%#]", "pp. %##-%##", "ISBN 978-#-###-#####-#"],
    "dates": ["19##", "20##", "20##-0%-1#", "0%/2#/20##", "1#.0%.19##", "19##-20##"],
    "times": ["1#:3#", "1#:3#:0#"],
    "phrases": ["%# %# %## %", "%# {Word} {Word}", "{Word}. {Word} {Word}", "@{word}"],
    "codes": [
        "{word}=~~~~~~~~~~~~~~~~",
        '"~~~~~~~~~~~~~~~~~~~~~~~~"',
        "????#??#?#????##????",
    ],
}

_NEGATIVE_TEMPLATES = [
    template for templates in HARD_NEGATIVES.values() for template in templates
]
_PLACEHOLDER = re.compile(r"\{\w+\}|[#%?~]")
_CHOICES = {
    "#": string.digits,
    "%": string.digits[1:],
    "?": string.ascii_uppercase,
    "~": string.hexdigits[:16],
}

type Example = tuple[str, list[tuple[str, int, int]]]


def generate_synthetic_examples(
    phrases: Sequence[str], count: int, seed: int = 1
) -> list[Example]:
    """Generate passages with (kind, start, end) entities, using ``phrases`` as filler text."""
    rng = random.Random(seed)
    return [
        _generate_example(
            rng, phrases or ["{Word} {word} {word}, {word}. {Word} {word}"]
        )
        for _ in range(count)
    ]


def _generate_example(rng: random.Random, phrases: Sequence[str]) -> Example:
    def sample_filler(max_words: int) -> str:
        words = _fill_template(rng, rng.choice(phrases)).split(" ")
        start = rng.randrange(len(words))
        return "".join(
            word + " " for word in words[start : start + rng.randint(0, max_words)]
        )

    text, spans = sample_filler(5), []
    for _ in range(rng.randint(1, 3)):
        kind = rng.choice([*TEMPLATES, "email", "card", "phone", *[None] * 8])
        context, _, value = _fill_template(
            rng, rng.choice(TEMPLATES.get(kind, _NEGATIVE_TEMPLATES))
        ).rpartition("|")
        if kind == "card":
            checksum_error = rng.choice([0, 0, rng.randint(1, 9)])
            check_value = checksum_error - luhn_sum(
                re.sub("[ -]", "", value[:-1]) + "0"
            )
            value = value[:-1] + str(check_value % 10)
            kind = None if checksum_error else kind
        text += context
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += (
            value
            + rng.choice([" ", " ", " ", ", ", ". ", "\n", ".\n"])
            + sample_filler(3)
        )
    return text, spans


def _fill_template(rng: random.Random, template: str) -> str:
    def generate_value(placeholder: re.Match) -> str:
        if placeholder[0] in _CHOICES:
            return rng.choice(_CHOICES[placeholder[0]])
        if placeholder[0] == "{byte}":
            return str(rng.randrange(256))
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return word.title() if placeholder[0] == "{Word}" else word

    return _PLACEHOLDER.sub(generate_value, template)
