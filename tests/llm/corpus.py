"""Small corpora made up for the tests: invented words, near copies and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, letters="abcdefgh", count=60):
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count)]


def row(doc_id, text, lang=None, source="made-up"):
    return doc_id, text, lang, source, len(text) if text is not None else None


def documents(n=60, seed=1):
    """Documents of which every third is a copy of an earlier one with up to three words changed."""
    rng, out = random.Random(seed), []
    for k in range(n):
        if k % 3 == 2:
            w = rng.choice(out)[1].split(" ")
            for _ in range(rng.randint(0, 3)):
                w[rng.randrange(len(w))] = "new" + str(rng.randrange(99))
        else:
            w = words(rng, count=rng.choice([4, 9, 12, 20, 40, 120]))
        out.append(row(k * 7 % n, " ".join(w)))
    return out


def odd_documents():
    """Nulls, empty and blank texts, one long text, unusual letters, repeated rows."""
    long = " ".join(words(random.Random(2), count=30_000))
    texts = [None, "", " \n\t ", "a", "...", "12 34", long, "日本語のテキスト。改行\n\n  x", "emoji 😀😀 <|endoftext|> end",
             "same text", "same text", "İK ſ ß", "a\u0085b c d", "x" * 40_000]
    rows = [row(k, t, None if k % 2 else "en") for k, t in enumerate(texts)]
    return [*rows, rows[3], (99, "no length", None, None, None)]
