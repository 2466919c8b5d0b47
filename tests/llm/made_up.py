"""Test text generators. All languages, prose and noise here are synthetic."""

import random

SYLLABLES_BY_LANGUAGE = {
    "ka": "ka ki ko ta to mi ru na shi ro".split(),
    "el": "el en ist ung ber sch ach ver ä ü".split(),
    "да": "да но ра ви ст ко ли ме ть ж".split(),
}

# Edge-case inputs that the operators must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  two  spaces \n\n and\ttabs\r\n",
    "it's IT'S don't 'll 12,345.6 a1b2",
    "no\xa0break \xa0 wide　  \n line\x85 end ",
    "É é ß ﬁ 梦 😀 é \x00\x1f",
    "a <|endoftext|> b<|endoftext|><|endoftext|> <s>",
    "x" * 5000,
]


def words(count, seed=0, language="ka"):
    rng = random.Random(seed)
    syllables = SYLLABLES_BY_LANGUAGE[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count, seed=0, language="ka"):
    return " ".join(words(count, seed, language))


def replace_random_words(text, num_edits, seed):
    """Replace `num_edits` random words with tokens unique to the seed and position."""
    tokens = text.split()
    for pos in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[pos] = f"edit{seed}at{pos}"
    return " ".join(tokens)
