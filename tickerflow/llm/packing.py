"""Best-fit packing of documents into training sequences, with conflicts.

A sequence (bin) holds up to ``capacity`` words. Two documents of the same source
or the same duplicate cluster never share one. Documents are dealt to shards of
bounded size; each shard is packed in one task, longest pieces first, each into
the compatible bin that it fills best.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.text import split_words
from tickerflow.session import Workspace

PLACED = "bin_id long, source string, doc_id long, first_word long, n_words long, row long"
#: The words that ``split_words`` finds.
_WORD = re.compile(rb"[^\t-\r ]+")


class Bins:
    """Open bins by the room they have left.

    ``sizes`` has bit r set while some bin has room r, so the next larger room is
    one shift away. A bin carries a bitmap of its sources and one of its clusters.
    """

    def __init__(self, capacity: int):
        self.capacity, self.count, self.sizes = capacity, 0, 0
        self.open: dict[int, list[tuple[int, int, int]]] = {}

    def place(self, size: int, source: int, cluster: int) -> int:
        """The number of the tightest bin without a conflict, a new one if there is none."""
        room = size
        while rest := self.sizes >> room:
            room += (rest & -rest).bit_length() - 1
            bins = self.open[room]
            for at, (number, sources, clusters) in enumerate(bins):
                if not (sources & source or clusters & cluster):
                    bins[at] = bins[-1]
                    bins.pop()
                    if not bins:
                        self.sizes ^= 1 << room
                    self._keep(room - size, number, sources | source, clusters | cluster)
                    return number
            room += 1
        self.count += 1
        self._keep(self.capacity - size, self.count - 1, source, cluster)
        return self.count - 1

    def _keep(self, room: int, number: int, sources: int, clusters: int) -> None:
        if room:
            self.open.setdefault(room, []).append((number, sources, clusters))
            self.sizes |= 1 << room


def cut(text: str, size: int) -> list[str]:
    """The text in parts of ``size`` words and a rest. White space stays, so the parts joined give the text again."""
    data = text.encode("utf-8", "surrogatepass")
    cuts = [0, *(word.start() for word in islice(_WORD.finditer(data), size, None, size)), len(data)]
    return [data[a:b].decode("utf-8", "surrogatepass") for a, b in zip(cuts, cuts[1:])]


def pack(docs: DataFrame, capacity: int = 2048, shard: int = 8192, with_text: bool = False,
         id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Where each piece of each document goes: ``bin_id``, ``source``, ``doc_id``, ``first_word``, ``n_words``.

    Length is counted in words. Documents longer than ``capacity`` are cut into
    full pieces and a rest. Documents with the same words, letter case aside,
    form a duplicate cluster. A null source conflicts with nothing. Null and blank
    texts have no piece. Rows with a repeated or null id are documents of their
    own. A shard holds about ``shard`` documents whatever the table's size.

    ``with_text`` adds each piece's ``text``, for callers that don't keep ``docs``.
    """
    work = Workspace(docs.sparkSession, "packing")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [split_words(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "source": batch["source"], "n": [len(w) for w in words],
                "cluster": [xxhash.xxh3_64_intdigest(b" ".join(w).lower()) >> 1 for w in words],
                **({"text": batch["text"]} if with_text else {}),
            })

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.col(source_col).cast("string").alias("source"))
    sizes = rows.mapInPandas(measure, "doc_id long, source string, n long, cluster long" + ", text string" * with_text).where("n > 0")
    sizes = work.keep(sizes.withColumn("row", F.monotonically_increasing_id()), "sizes")
    shards = max(1, -(-sizes.count() // shard))

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        bins, placed = Bins(capacity), []
        bits: dict = {}
        bit = lambda value: 1 << bits.setdefault(value, len(bits))
        group = group.assign(rest=group["n"] % capacity).sort_values(["rest", "row"], ascending=[False, True])
        for n, rest, source, cluster, doc, row in zip(group["n"], group["rest"], group["source"], group["cluster"], group["doc_id"], group["row"]):
            own = 0 if pd.isna(source) else bit(source)
            pieces = [(first, capacity) for first in range(0, n - rest, capacity)] + [(n - rest, rest)] * (rest > 0)
            placed += [(bins.place(size, own, bit(cluster)), source, doc, first, size, row) for first, size in pieces]
        out = pd.DataFrame(placed, columns=["bin_id", "source", "doc_id", "first_word", "n_words", "row"])
        return out.assign(bin_id=out["bin_id"] + (int(group["shard"].iloc[0]) << 32), doc_id=out["doc_id"].astype("Int64"))

    dealt = sizes.drop("text").withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    placed = dealt.groupBy("shard").applyInPandas(fill, PLACED)
    if not with_text:
        return placed.drop("row")

    @F.pandas_udf("array<string>")
    def parts(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: cut(t, capacity))

    # A document's places are in one row, in the order of its parts, so its text is sent once.
    places = placed.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words", "bin_id"))).alias("place"))
    texts = sizes.select("row", "source", "doc_id", "text").join(places, "row")
    pieces = texts.select("source", "doc_id", F.explode(F.arrays_zip("place", parts("text").alias("text"))).alias("piece"))
    return pieces.select("piece.place.bin_id", "source", "doc_id", "piece.place.first_word", "piece.place.n_words", "piece.text")
