"""Small document tables invented for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, held string"

WORDS = {
    "en": "the of and to in that it was for on are as with his they at be this from have".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas plus avec".split(),
}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "", ",", "."]) for _ in range(words))


def documents(count: int = 120, seed: int = 1) -> list[tuple]:
    """Prose in three languages, then copies, near copies, nulls, blanks and one very long text."""
    rng = random.Random(seed)
    rows = [(i, sentence(rng, lang := rng.choice(list(WORDS)), rng.randrange(30, 200)), lang,
             f"s{rng.randrange(4)}", None, None) for i in range(count)]
    texts = [
        None, "", " \t\n", " ", "12 34 %%", "a", "A  a", rows[3][1], rows[3][1].replace(" ", "\n "),
        rows[3][1], rows[4][1] + " end", rows[4][1] + " End", "naïve ΣΑΣ 東京 İ 😀 é",
        "word\x1cword <|endoftext|> It's 'S", "z" * 3000, sentence(rng, "en", 30_000),
    ]
    odd = [(1000 + i, text, None if i % 2 else "en", None if i % 3 else "s1", i, "x") for i, text in enumerate(texts)]
    return rows + odd
