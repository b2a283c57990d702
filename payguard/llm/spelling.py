"""Spelling variants: every word of a corpus with the frequent word it is a slip of.

1. Tasks count words text by text and send each word once, with its count.
2. Every word walks down two tries, one over words and one over reversed words.  A trie node's number
   follows from its parent's number and the letter between them, so all tasks number alike.  A word is
   filed under (prefix node, suffix node) at every place, once whole and once with the next letter
   skipped.  Words that share a pair differ by one letter: replaced if both skip one, else inserted.
3. A pair holds at most one whole word and one word for every letter, so its list is bounded by the
   alphabet, however common the words are.  Each list hands its words their near words' count and best.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.functions.ordering import global_positions
from payguard.llm.storage import stored

LEAST_LETTERS = 5
LEAST_USES = 3
#: A form is used at least this many times as often as its variant.
LEAD = 2
#: Words a task counts before it sends them on.
HELD_WORDS = 100_000
#: Lower-cases A-Z in Latin-1 bytes, keeps a-z and U+00C0 to U+00FF, and blanks all else.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
#: Child number = (parent number * STEP + letter) modulo a Mersenne prime.
STEP, PRIME = 0x1B873593CC9E2D51, (1 << 61) - 1
WHOLE, SKIPS, SKIPS_AGAIN = 0, 1, 2


def letter_runs(text: str | None) -> list[bytes]:
    """Maximal runs of A-Z, a-z and U+00C0 to U+00FF in Latin-1, with A-Z lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """(word, n): occurrences over all texts of every word of at least `least_letters` letters."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for frame in frames:
            for text in frame.text:
                total.update(w for w in letter_runs(text) if len(w) >= least_letters)
                if len(total) >= HELD_WORDS:
                    yield sent(total)
                    total.clear()
        yield sent(total)

    def sent(total: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": [w.decode("latin-1") for w in total], "n": np.fromiter(total.values(), np.int64, len(total))})

    texts = docs.select(F.col(text_col).cast("string").alias("text")).filter("text is not null")
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _path(letters: str) -> list[int]:
    """Numbers of the trie nodes from the root to the end of `letters`."""
    nodes = [1]
    for letter in letters:
        nodes.append((nodes[-1] * STEP + ord(letter)) % PRIME)
    return nodes


def _filed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words under their pairs of nodes: (before, after, id, n, how)."""
    for frame in frames:
        for start in range(0, len(frame), 1000):
            part = frame[start:start + 1000]
            before, after, how = [], [], []
            for word in part.word:
                down, up = _path(word), _path(word[::-1])[::-1]
                before += down + down[:-1]
                after += up + up[1:]
                # Any letter of a double one can be skipped with the same result; only the first counts for that.
                how += [WHOLE] * len(down) + [SKIPS_AGAIN if a == b else SKIPS for a, b in zip(word, " " + word)]
            times = 2 * part.word.str.len() + 1
            yield pd.DataFrame({"before": before, "after": after, "id": np.repeat(part.id, times).to_numpy(),
                                "n": np.repeat(part.n, times).to_numpy(), "how": how})


def near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, best): how many of `words` (id, word, n) are one letter away, and the first of them.

    A letter is inserted, deleted or replaced.  `best` has the largest n, then the smallest id, as
    (n, -id).  Words without near ones are left out.
    """
    filed = words.select("id", "word", "n").mapInPandas(_filed, "before long, after long, id long, n long, how int")
    lists = (filed.groupBy("before", "after").agg(F.collect_list(F.struct("n", (-F.col("id")).alias("id"), "how")).alias("held"))
             .filter(F.size("held") > 1).select(F.sort_array("held", asc=False).alias("held")))
    near = F.expr("filter(held, o -> o.id != word.id and (o.how * word.how > 0 or o.how + word.how = 1))")
    each = lists.select("held", F.explode("held").alias("word")).select((-F.col("word.id")).alias("id"), near.alias("near"))
    return each.filter(F.size("near") > 0).groupBy("id").agg(
        F.sum(F.size("near")).alias("n_near"), F.max(F.struct(F.col("near")[0]["n"].alias("n"), F.col("near")[0]["id"].alias("id"))).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(id, root): the end of each chain of forms (id, root).  Every round halves what is left of a chain."""
    forms = stored(forms, "forms")
    while True:
        on = forms.select(F.col("id").alias("root"), F.col("root").alias("next"))
        if forms.join(on, "root", "left_semi").isEmpty():
            return forms
        forms = stored(forms.join(on, "root", "left").select("id", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES,
                      lead: int = LEAD) -> DataFrame:
    """Words of all texts with the form each is a variant of: (word, form, root, n, n_near, form_n).

    Words are runs of Latin letters, A-Z lower-cased, used `least_uses` times or more.  Words are near
    if one inserted, deleted or replaced letter turns one into the other; `n_near` counts them.  A word's
    form is its most frequent near word (ties: the first in code-point order) if that is used at least
    `lead` times as often, else null.  `root` follows the forms to the last; a word without one is its own.

    Null and empty texts have no words; repeated rows count again; texts and words may have any length.
    Without words the result is empty.  No column but `text_col` is read.
    """
    counts = word_counts(docs, text_col, least_letters).filter(F.col("n") >= least_uses)
    words = stored(global_positions(counts, ["word"], name="id"), "words")
    best = F.when(F.col("best.n") >= lead * F.col("n"), F.col("best"))
    found = stored(words.join(near_words(words), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), best["n"].alias("form_n"), (-best["id"]).alias("form_id")), "near")
    roots = _roots(found.filter("form_id is not null").select("id", F.col("form_id").alias("root")))
    forms = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    ends = words.select(F.col("id").alias("root"), F.col("word").alias("end"))
    return (found.join(forms, "form_id", "left").join(roots, "id", "left").join(ends, "root", "left")
            .select("word", "form", F.coalesce("end", "word").alias("root"), "n", "n_near", "form_n"))
