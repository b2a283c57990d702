"""Best-fit packing of tokenised documents into training sequences by a grouping genetic algorithm."""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payguard.llm.storage import stored
from payguard.llm.tokens import encoder, read_vocabulary
from payguard.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Pieces that are packed together; more of them leave less room unused, fewer take less memory.
GROUP_PIECES = 50_000
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 3
STATE = "team long, island int, counts binary, bins binary, used long"


def pieces(docs: DataFrame, vocabulary: tuple[dict[bytes, int], dict[str, int], str], size: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Token pieces of every document: only its first may be shorter than `size` if it is cut."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of, end = encoder(*vocabulary), np.array([end_id], dtype="<u4").tobytes()
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame.doc_id, frame.text):
                ids = ids_of(text) + end
                start, total = 0, len(ids) // 4
                for number, stop in enumerate(range(total % size or size, total + 1, size) if total > size else [total]):
                    rows.append((doc_id, number, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start = stop
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.assign(doc_id=out.doc_id.astype("Int64"))

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long"))


def _best_fit(bins: list[list[int]], loose: list[int], size: int) -> list[list[int]]:
    """Put loose lengths, longest first, each into the fullest bin that still has room for it."""
    by_room: dict[int, list[int]] = {}
    rooms = 0
    for i, held in enumerate(bins):
        room = size - sum(held)
        if room:
            by_room.setdefault(room, []).append(i)
            rooms |= 1 << room
    for length in sorted(loose, reverse=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            i = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[i].append(length)
        else:
            room, i = size, len(bins)
            bins.append([length])
        if room := room - length:
            by_room.setdefault(room, []).append(i)
            rooms |= 1 << room
    return bins


def _child(mother: list[list[int]], father: list[list[int]], counts: np.ndarray, size: int, rng: random.Random) -> list[list[int]]:
    """Inject the father's well-filled bins, drop what the mother then has twice, best-fit the displaced."""
    left = counts.tolist()
    full = [held for held in father if sum(held) == size]
    bins = rng.sample(full, len(full) * rng.randint(5, 9) // 10)
    for held in bins:
        for length in held:
            left[length] -= 1
    for held in sorted(mother, key=sum, reverse=True):
        if sum(held) < size and rng.random() < 0.5:
            continue
        for n, length in enumerate(held):
            left[length] -= 1
            if left[length] < 0:
                for back in held[:n + 1]:
                    left[back] += 1
                break
        else:
            bins.append(held)
    return _best_fit([list(held) for held in bins], [length for length, n in enumerate(left) for _ in range(n)], size)


def _fitness(bins: list[list[int]]) -> tuple[int, int]:
    return len(bins), -sum(sum(held) ** 2 for held in bins)


def _packed(bins: list[list[int]]) -> bytes:
    return np.array([x for held in bins for x in (*held, 0)], dtype=np.int32).tobytes()


def _unpacked(data: bytes) -> list[list[int]]:
    flat = np.frombuffer(data, np.int32)
    ends = np.flatnonzero(flat == 0)
    return [flat[a:b].tolist() for a, b in zip(np.r_[0, ends[:-1] + 1], ends)] if len(ends) else []


def assignment(lengths: DataFrame, size: int, islands: int = ISLANDS, epochs: int = EPOCHS,
               generations: int = GENERATIONS) -> DataFrame:
    """Bins for (team, length, uses): one row per place, (team, length, nth, bin, offset).

    Pieces of one length are interchangeable, so islands evolve counts of lengths, not pieces.  Each
    island of a team keeps its best solution; between epochs the elite moves on to the next island.
    """

    def evolve(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        team, island = (int(k) for k in key)
        counts = np.frombuffer(frame.counts.iloc[0], np.int64)
        rng = random.Random(f"{team}/{island}/{frame.used.sum()}")
        least = -(-int(counts @ np.arange(len(counts))) // size)
        population = [_unpacked(b) for b in frame.bins if b is not None]
        if not population:
            loose = [length for length, n in enumerate(counts.tolist()) for _ in range(n)]
            population = [_best_fit([], loose, size)]
            rng.shuffle(loose)
            some = len(loose) // (4 + island)
            population.append(_best_fit(_best_fit([], loose[:some], size), loose[some:], size))
        for _ in range(generations):
            population.sort(key=_fitness)
            if len(population[0]) <= least:
                break
            mother, father = rng.sample(population[:3], 2) if len(population) > 1 else (population[0], population[0])
            population = population[:3] + [_child(mother, father, counts, size, rng)]
        best = min(population, key=_fitness)
        return pd.DataFrame([(team, island, counts.tobytes(), _packed(best), len(best))],
                            columns=["team", "island", "counts", "bins", "used"])

    def counted(frame: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(size + 1, dtype=np.int64)
        counts[frame.length.to_numpy()] = frame.uses.to_numpy()
        return pd.DataFrame([(frame.team.iloc[0], i, counts.tobytes(), None, 0) for i in range(islands)],
                            columns=["team", "island", "counts", "bins", "used"])

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for team, data in zip(frame.team, frame.bins):
                flat = np.frombuffer(data, np.int32).astype(np.int64)
                before = np.cumsum(flat) - flat
                number = np.cumsum(flat == 0) - (flat == 0)
                first = np.r_[0, np.flatnonzero(flat == 0)[:-1] + 1] if len(flat) else np.empty(0, np.int64)
                out = pd.DataFrame({"team": team, "length": flat, "bin": number, "offset": before - before[first][number]})
                out = out[out.length > 0]
                yield out.assign(nth=out.groupby("length").cumcount() + 1)[["team", "length", "nth", "bin", "offset"]]

    state = lengths.groupBy("team").applyInPandas(counted, STATE)
    for epoch in range(epochs):
        if epoch:
            elite = state.withColumn("island", ((F.col("island") + 1) % islands).cast("int"))
            state = state.unionByName(elite)
        state = stored(state.groupBy("team", "island").applyInPandas(evolve, STATE), "islands")
    best = state.groupBy("team").agg(F.min_by("bins", F.struct("used", "island")).alias("bins"))
    return best.mapInPandas(places, "team long, length long, nth long, bin long, offset long")


def pack(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most `size` tokens.

    A document is its ids by the byte-level BPE in `tokenizer_file`, then `end_id`; null texts are
    empty.  Only longer documents are cut, into pieces of `size` tokens of which the first may be
    shorter.  Returns one row per piece: doc_id, piece, start, length, ids_crc32 (of its ids as
    unsigned 32-bit numbers), sequence_id, offset.  Full pieces are sequences of their own; the others
    are dealt at random into teams of about `GROUP_PIECES`, each packed by its own islands.
    """
    cut = stored(pieces(docs, read_vocabulary(tokenizer_file), size, end_id, id_col, text_col), "pieces")
    part = cut.filter(F.col("length") < size)
    teams = -(-part.count() // GROUP_PIECES) or 1
    part = part.withColumn("team", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(teams)))
    uses = part.groupBy("team", "length").agg(F.count("*").alias("uses"))
    nth = F.row_number().over(Window.partitionBy("team", "length").orderBy("doc_id", "piece")).cast("long")
    # One row for every piece, so it is never sent to all executors.
    places = stored(assignment(uses, size), "places")
    packed = part.withColumn("nth", nth).join(places.hint("merge"), ["team", "length", "nth"])
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    whole = cut.filter(F.col("length") == size).withColumn("sequence_id", 2 * F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    return packed.withColumn("sequence_id", 2 * (F.col("team") * (4 * GROUP_PIECES) + F.col("bin")) + 1).select(*columns).unionByName(
        whole.select(*columns))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole `documents` table in sequences of 1024 tokens of the vocabulary in $TOKENIZER_DIR."""
    return pack(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
