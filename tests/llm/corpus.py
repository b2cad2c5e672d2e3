"""Made-up documents for the text-corpus tests, odd rows included, and plain-Python versions of what jobs compute."""

import math
import random
import re
from collections import Counter

#: Column names that operators use inside; documents may have them too.
CLASHING = ["score", "component", "label", "key", "segment", "posterior", "a"]
_SYLLABLES = {"en": ["the", "ing", "er", "and", "wh", "ould"], "de": ["sch", "ung", "ei", "der", "zu", "keit"], "fr": ["eau", "que", "é", "les", "ment", "oi"]}


def prose(lang, words, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 3))) + rng.choice(["", "", "", ".", "\n"]) for _ in range(words))


def odd_texts():
    """(doc_id, text): missing, empty and blank texts, very long ones, copies, near copies and a repeated row."""
    base = prose("en", 200, 1)
    words = base.split()
    near = " ".join(words[:100] + ["changed"] + words[101:])
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "Word"), (5, "two words"), (6, prose("de", 30_000, 2)), (7, base), (8, base.upper()), (9, near)]
    rows += [(10, "same line\n" * 8 + "##$$ end"), (11, "again and again " * 60), (7, base), (12, "Größe \u0130 \u03a3\u03a3 naïve \x1c x\u00a0y 字"), (13, "two words")]
    return rows + [(20 + i, prose(lang, 40 + 9 * i, i)) for i, lang in enumerate(["en", "de", "fr"] * 6)]


def documents(spark, rows=None, **columns):
    rows = odd_texts() if rows is None else rows
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
    lang = lambda i: ["en", "de", "fr"][(i - 20) % 3] if i and i >= 20 else None
    return spark.createDataFrame([(i, t, lang(i), f"s{(i or 0) % 3}", len(t or ""), *["x"] * len(CLASHING)) for i, t in rows], schema)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def measures(text):
    words = words_of(text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def components(rows, k, threshold):
    """{doc_id: smallest id reachable by links}, every pair compared."""
    sets = {}
    for i, text in rows:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + k]) for j in range(len(words) - k + 1)} or ({tuple(words)} if words else set())
    found = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and both >= threshold * len(sets[a] | sets[b]) - 1e-9:
                    found[a] = found[b] = min(found[a], found[b])
    return {i: (len(s), found[i]) for i, s in sets.items()}


def is_power_of_two(n):
    return math.log2(n).is_integer()
