"""A language model of a corpus in searchable files, and scores of texts by it.

The model knows runs of up to ``ORDER`` words. It is a tree: words, for each
word those that follow it, for each such pair those that follow the pair, and
so on. It is cut by the first word into files in a shared folder; runs that
begin with a very frequent word are dealt out by their second word instead.
Each level lists its words in the order of their parents, with Elias-Fano
pointers from a node to the range of its followers, so a search only looks
there. Words take two bytes, less frequent ones four or six. A run that
occurred only once goes on in one way, so the rest of it is stored as a plain
row of words. Smoothed probabilities are rounded to ``STEPS`` steps, and those
of runs that occurred only once follow from the run before and take no room.
Scoring tasks map the files into memory and walk down the tree from all words
of many texts at once.
"""

from __future__ import annotations

import json
import pickle
import uuid

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.elias_fano import Increasing, Marked, Pointers, search
from rosterflow.llm.texts import LOWER, SPACED_WORDS, SpanHasher, find_words, shipped, spread, text_chunks, typed
from rosterflow.session import materialize, work_path

#: Words in the longest runs that are counted.
ORDER = 5
#: Steps between the smallest and the greatest probability of a level.
STEPS = 255
#: Texts of about so many bytes share one look-up.
BLOCK_BYTES = 8 << 20
#: What stands before and after the words of a text.
START, END = np.uint64(1), np.uint64(2)
#: The first two bytes of words that have no number of their own; part of their hash follows.
RARE = 0xFFFF
#: So many words have a number of two bytes. What stands between these and ``RARE`` begins a number of four bytes.
SHORT = RARE - 4
#: How many words have a number.
NUMBERED = SHORT + (RARE - SHORT << 16)
#: The part of all texts from which frequent words are found. It only decides how the model is stored, not what it holds.
LOOKED_AT = 0.05


def tokens_of(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """A start, hashes of the lower-cased words and an end for each text, and n + 1 offsets."""
    data = LOWER[data]
    starts, ends, words = find_words(data, offsets, SPACED_WORDS)
    at = words + 2 * np.arange(len(words))
    out = np.full(at[-1], END, np.uint64)
    out[at[:-1]] = START
    body = np.ones(len(out), bool)
    body[at[:-1]] = body[at[1:] - 1] = False
    out[body] = hasher.words(data, starts, ends)
    return out, at


def packed(values: np.ndarray) -> np.ndarray:
    """Counts, mostly small, in a byte each; those from 255 on follow in full."""
    return np.concatenate([np.array([len(values)], "<i8").view(np.uint8), np.minimum(values, 255).astype(np.uint8),
                           values[values >= 255].astype("<i8").view(np.uint8)])


def unpacked(data: np.ndarray) -> np.ndarray:
    n = int(data[:8].copy().view("<i8")[0])
    out = data[8:8 + n].astype(np.int64)
    out[out == 255] = data[8 + n:].copy().view("<i8")
    return out


def gaps(values: np.ndarray) -> np.ndarray:
    """Rising numbers as the bytes of their distances: all first bytes, then all second ones, and so on."""
    return np.diff(values, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.ravel()


def from_gaps(data: np.ndarray) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(data.reshape(8, -1).T).view("<u8").ravel(), dtype=np.uint64)


def digits(written: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first two bytes of all written words, the next two of those that have them, and the last two."""
    first = (written >> np.uint64(32)).astype(np.uint16)
    return first, (written[first >= SHORT] >> np.uint64(16)).astype(np.uint16), written[first == RARE].astype(np.uint16)


def from_digits(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    out = first.astype(np.uint64) << np.uint64(32)
    out[first >= SHORT] |= second.astype(np.uint64) << np.uint64(16)
    out[first == RARE] |= third
    return out


def discount(once: int, twice: int) -> float:
    """The part of its count that each run gives up for unseen ones: more, the more runs occurred only once."""
    return once / (once + 2 * twice) if once and twice else 0.75


class Words:
    """How words are written, and which file holds the runs that begin with them."""

    def __init__(self, frequent: np.ndarray, hot: np.ndarray, parts: int):
        """``frequent`` words in falling order get numbers; runs after ``hot`` ones are dealt out by their second word."""
        self.order = np.argsort(frequent)
        self.frequent, self.hot, self.parts = frequent[self.order], hot, parts

    def written(self, names: np.ndarray) -> np.ndarray:
        """What stands for each word in the model: six bytes, of which frequent words only use the first two or four."""
        out = np.uint64(RARE << 32) | names & np.uint64(0xFFFFFFFF)
        at = np.searchsorted(self.frequent, names)
        at[at == len(self.frequent)] = 0
        if len(self.frequent):
            known = self.frequent[at] == names
            number = self.order[at[known]]
            more = number - SHORT
            out[known] = np.where(more < 0, number << 32, (SHORT + (more >> 16) << 32) | (more & 0xFFFF) << 16)
        return out

    def homes(self, names: np.ndarray) -> np.ndarray:
        """The part of each word: equal ranges of hashes, in order."""
        return ((names >> np.uint64(32)) * np.uint64(self.parts) >> np.uint64(32)).astype(np.int64)

    def split(self, names: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The positions of frequent first words, whose runs belong to the part of the next word."""
        return np.flatnonzero(np.isin(names, self.hot)[word])


def frequent_words(docs: DataFrame, parts: int) -> Words:
    """Find words worth a short number, and those that would fill more than one part."""
    def count(batches):
        for tokens, _, _ in _blocks(batches, SpanHasher()):
            names, amount = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": np.append(names, np.uint64(0)).view(np.int64), "n": np.append(amount, len(tokens))})

    # Word 0 stands for all words together, so it comes first.
    found = docs.sample(LOOKED_AT, 1).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).orderBy(
        F.desc("n"), (F.col("word") != 0), "word").limit(NUMBERED + 1).toArrow()
    words, amount = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    hot = words[1:][amount[1:] * parts > amount[:1]] if len(words) else words
    return Words(words[1:], np.sort(hot[hot != END]), parts)


class WrittenWords:
    """Words as they are written in the model, each of which can be read by itself."""

    def __init__(self, arrays: dict[str, np.ndarray], name: str):
        self.first, self.second, self.third = (arrays[f"{name}.{k}"] for k in ("first", "second", "third"))
        self.longer, self.longest = Marked(arrays[f"{name}.longer"]), Marked(arrays[f"{name}.longest"])

    @staticmethod
    def arrays(written: np.ndarray, name: str) -> dict[str, np.ndarray]:
        first, second, third = digits(written)
        return {f"{name}.first": first, f"{name}.second": second, f"{name}.third": third, f"{name}.longer": Marked.of(first >= SHORT).bits,
                f"{name}.longest": Marked.of(first[first >= SHORT] == RARE).bits}

    def at(self, index: np.ndarray) -> np.ndarray:
        first = self.first[index]
        out = first.astype(np.uint64) << np.uint64(32)
        longer = np.flatnonzero(first >= SHORT)
        place = self.longer.place(index[longer])[1]
        out[longer] |= self.second[place].astype(np.uint64) << np.uint64(16)
        longest = first[longer] == RARE
        out[longer[longest]] |= self.third[self.longest.place(place[longest])[1]]
        return out


class ModelPart:
    """Some first words and what follows them.

    The nodes of a level are the followers of words, or of runs that occurred
    more than once. Those that occurred only once have a row of words instead
    of followers.
    """

    def __init__(self, arrays: dict[str, np.ndarray], hot: np.ndarray, hot_counts: np.ndarray, hot_kinds: np.ndarray):
        """Words that other parts have too, ``hot`` ones, get their counts in all of them."""
        self.arrays = arrays
        self.words = Increasing(arrays["words.low"], arrays["words.bits"])
        self.order = 1 + sum(k.endswith(".pointers") for k in arrays)
        self.pointers = [Pointers(arrays[f"{level}.pointers"]) for level in range(1, self.order)]
        self.again = [Marked(arrays[f"{level}.again"]) for level in range(1, self.order)]
        self.followers = [WrittenWords(arrays, f"{level}") for level in range(1, self.order)]
        self.rest = [WrittenWords(arrays, f"{level}.rest") for level in range(1, self.order - 1)]
        self.counts = unpacked(arrays["counts"])
        self.kinds = self.pointers[0].sizes(len(self.counts)) if self.pointers else np.zeros_like(self.counts)
        place = self.words.find(hot)
        here = place >= 0
        self.counts[place[here]], self.kinds[place[here]] = hot_counts[here], hot_kinds[here]

    @staticmethod
    def build(trees: list[dict], order: int) -> tuple[dict[str, np.ndarray], np.ndarray, list[np.ndarray], np.ndarray, list[np.ndarray]]:
        """Sum up the squeezed trees of many blocks of texts, which are used up.

        Returns the arrays to store, the words, the counts of the runs of each
        length, how many words follow each word, and the counts of those nodes
        of each level that occurred more than once.
        """
        def taken(key):
            return [unsqueezed(t.pop(key)) for t in trees]

        names, node = np.unique(np.concatenate([from_gaps(w) for w in taken("words")]), return_inverse=True)
        stored = Increasing.of(names)
        # Of each level: counts, words as numbers, the words behind the numbers from SHORT on, and where the followers of each node begin.
        counts, numbers, longer, begins = [], [None], [None], []
        for level in range(order):
            amount = np.concatenate([unpacked(c) for c in taken(f"{level}.counts")])
            if level:
                tree = np.repeat(node, np.concatenate([unpacked(c) for c in taken(f"{level}.sizes")])) << 32
                first = np.concatenate(taken(f"{level}.low")) | np.concatenate(taken(f"{level}.high")).astype(np.uint16) << 8
                long = np.flatnonzero(first >= SHORT)
                words, place = np.unique(from_digits(first[long], np.concatenate(taken(f"{level}.second")),
                                                     np.concatenate(taken(f"{level}.third"))), return_inverse=True)
                first = first.astype(np.uint32)
                first[long] = SHORT + place
                tree |= first
                del first, long, place, node
                tree, node = np.unique(tree, return_inverse=True)
                numbers.append((tree & 0xFFFFFFFF).astype(np.uint32))
                longer.append(words)
                begins.append(np.searchsorted(tree, np.arange(len(counts[-1]) + 1) << 32).astype(np.uint32))
            found = np.bincount(node, amount, int(node.max(initial=-1)) + 1)
            counts.append(found.astype(np.min_scalar_type(int(found.max(initial=0)))))

        def written(level, at):
            number = numbers[level][at]
            out = number.astype(np.uint64) << np.uint64(32)
            out[number >= SHORT] = longer[level][number[number >= SHORT] - SHORT]
            return out

        arrays = {"words.low": stored.low, "words.bits": stored.bits, "counts": packed(counts[0])}
        repeated, parents = [], np.arange(len(names))
        for level in range(1, order):
            first, last = begins[level - 1][parents].astype(np.int64), begins[level - 1][parents + 1].astype(np.int64)
            above = np.repeat(np.arange(len(parents)), last - first)
            own = np.arange(len(above)) + np.repeat(first - np.cumsum(last - first) + last - first, last - first)
            again = counts[level][own] > 1
            arrays |= {f"{level}.pointers": Pointers.of(above, len(parents)).bits, f"{level}.again": Marked.of(again).bits,
                       **WrittenWords.arrays(written(level, own), f"{level}")}
            parents = own[again]
            repeated.append(counts[level][parents].astype(np.int64))
            if level + 1 < order:
                # After the end of a text, nothing is asked for; zeros fill the row.
                at = own[~again]
                row, rest = np.arange(len(at)), np.zeros((len(at), order - 1 - level), np.uint64)
                for further in range(level + 1, order):
                    on = begins[further - 1][at] < begins[further - 1][at + 1]
                    at, row = begins[further - 1][at[on]].astype(np.int64), row[on]
                    rest[row, further - level - 1] = written(further, at)
                arrays |= WrittenWords.arrays(rest.ravel(), f"{level}.rest")
        return arrays, names, counts, np.diff(begins[0].astype(np.int64)) if begins else np.zeros(len(names), np.int64), repeated

    @staticmethod
    def write(arrays: dict[str, np.ndarray], folder: str, name: str) -> str:
        """Write arrays to a new file of the folder; its name."""
        from pyarrow.fs import FileSystem

        store, path = FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"{name}-{uuid.uuid4().hex}"
        head = json.dumps({k: [a.dtype.str, list(a.shape)] for k, a in arrays.items()}).encode()
        with store.open_output_stream(f"{path}/{name}", compression=None) as file:
            file.write(len(head).to_bytes(8, "little") + head + bytes(-len(head) % 8))
            for a in arrays.values():
                file.write(a.tobytes() + bytes(-a.nbytes % 8))
        return name

    @classmethod
    def open(cls, folder: str, names: list[str], *hot: np.ndarray) -> ModelPart:
        """Map the files of a part into memory where the folder is mounted, else read them."""
        from pyarrow.fs import FileSystem, LocalFileSystem

        arrays = {}
        for name in names:
            store, path = FileSystem.from_uri(f"{folder}/{name}")
            if isinstance(store, LocalFileSystem):
                data = np.memmap(path, np.uint8, "r").view(np.ndarray)
            else:
                with store.open_input_file(path) as file:
                    data = np.frombuffer(file.read_buffer(), np.uint8)
            size = int.from_bytes(data[:8].tobytes(), "little")
            at = 8 + size + -size % 8
            for key, (kind, shape) in json.loads(data[8:8 + size].tobytes()).items():
                length = int(np.prod(shape)) * np.dtype(kind).itemsize
                arrays[key] = data[at:at + length].view(kind).reshape(shape)
                at += length + -length % 8
        return cls(arrays, *hot)


class Smoothing:
    """How much each run gives up of its count for unseen ones, and how the shares that follow from it are stored.

    ``kept``: what a run has of the count of the run without its last word.
    ``given``: what all runs give up that begin with the same words. Both are
    stored as steps of their logarithm, and so are off by half a step at most.
    """

    def __init__(self, less: list[float], most: list[int], steps: int):
        self.less, self.steps = less, steps
        # The logarithm of the smallest share that each level can have.
        self.least = [0.0] + [float(np.log(min(d, 1 - d) / max(n, 2))) for d, n in zip(less[1:], most)]

    def rounded(self, level: int, shares: np.ndarray) -> np.ndarray:
        return np.rint(np.log(shares) / self.least[level] * self.steps).astype(np.min_scalar_type(self.steps))

    def shares(self, level: int, stored: np.ndarray) -> np.ndarray:
        return np.exp(stored * (self.least[level] / self.steps))

    def weights(self, part: ModelPart, repeated: list[np.ndarray]) -> dict[str, np.ndarray]:
        """What to store of runs that occurred more than once: their rounded shares."""
        out, above = {}, part.counts
        for level, count in enumerate(repeated, 1):
            sizes = part.pointers[level - 1].sizes(len(above))
            before = np.repeat(above, sizes)[part.again[level - 1].place(np.arange(sizes.sum()))[0]]
            out[f"{level}.kept"] = self.rounded(level, (count - self.less[level]) / before)
            if level < len(repeated):
                # An end has no followers; its value is never asked for.
                kinds = part.pointers[level].sizes(len(count))
                out[f"{level}.given"] = self.rounded(level + 1, self.less[level + 1] * np.maximum(kinds, 1) / count)
            above = count
        return out

    def follow(self, part: ModelPart, level: int, nodes: np.ndarray,
               wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Look for wanted followers of words, or of runs that occurred more than once.

        Returns the place of each among those that occurred more than once, its
        place among the others (-1: not there), what it keeps, and what its
        context gives up.
        """
        # Equal nodes stand together on the first level, and are looked up once.
        new = np.diff(nodes, prepend=-1) != 0
        first, last = (x[np.cumsum(new) - 1] for x in part.pointers[level - 1].range(nodes[new]))
        found = search(first, last, wanted, part.followers[level - 1].at)
        less, kinds = self.less[level], last - first
        if level == 1:
            kinds = part.kinds[nodes]
            given = less * kinds / part.counts[nodes]
        else:
            given = self.shares(level, part.arrays[f"{level - 1}.given"][nodes])
        known = np.flatnonzero(found >= 0)
        again, place = part.again[level - 1].place(found[known])
        several, once, kept = np.full(len(nodes), -1), np.full(len(nodes), -1), np.zeros(len(nodes))
        several[known[again]], once[known[~again]] = place[again], (found[known] - place)[~again]
        kept[known] = (1 - less) / less * given[known] / kinds[known]
        kept[known[again]] = self.shares(level, part.arrays[f"{level}.kept"][place[again]])
        return several, once, kept, given


def squeezed(arrays: dict[str, np.ndarray]) -> bytes:
    """Arrays in little room, each packed by itself, as their bytes differ in kind and few are needed at a time."""
    press = zstandard.ZstdCompressor(level=1)
    return pickle.dumps({k: (a.dtype.str, press.compress(a.tobytes())) for k, a in arrays.items()}, 5)


def unsqueezed(array: tuple[str, bytes]) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(array[1]), array[0])


class Model:
    """What tasks need to find their way in the files: all but the runs themselves."""

    def __init__(self, folder: str, files: dict[int, list[str]], words: Words, hot: tuple[np.ndarray, np.ndarray, np.ndarray], tokens: int, kinds: int,
                 smoothing: Smoothing):
        """``hot``: words whose runs are in several parts, how often they occurred, and how many words followed them."""
        self.folder, self.files, self.words, self.hot = folder, files, words, hot
        self.tokens, self.kinds, self.smoothing = tokens, kinds, smoothing


def block_trees(tokens: np.ndarray, at: np.ndarray, words: Words, order: int):
    """The runs of many texts, counted: (part, its tree)."""
    names, word = np.unique(tokens, return_inverse=True)
    written, home = words.written(names), words.homes(names)
    # A frequent first word is a root of its own in every part that has runs of it.
    split, root = words.split(names, word), word.copy()
    pairs, extra = np.unique(home[word[split + 1]] << 32 | word[split], return_inverse=True)
    root[split] = len(names) + extra
    home, owner = np.append(home, pairs >> 32), np.append(np.arange(len(names)), pairs & 0xFFFFFFFF)
    amount = np.bincount(root, minlength=len(home))
    used = np.lexsort((owner, home))
    used = used[amount[used] > 0]
    place = np.zeros(len(home), np.int64)
    place[used] = np.arange(len(used))
    cuts = np.searchsorted(home[used], np.arange(words.parts + 1))
    roots, amount = names[owner[used]], amount[used]
    full = np.flatnonzero(np.diff(cuts)).tolist()
    trees = {p: {"words": gaps(roots[cuts[p]:cuts[p + 1]]), "0.counts": packed(amount[cuts[p]:cuts[p + 1]])} for p in full}
    begin, node, stop = np.arange(len(tokens)), place[root], np.repeat(at[1:], np.diff(at))
    for level in range(1, order):
        inside = begin + level < stop
        begin, node, stop = begin[inside], node[inside], stop[inside]
        tree, node, amount = np.unique(node << 32 | word[begin + level], return_inverse=True, return_counts=True)
        sizes, follower = np.bincount(tree >> 32, minlength=int(cuts[-1])), tree & 0xFFFFFFFF
        below = np.append(0, np.cumsum(sizes))[cuts]
        for p in full:
            first, second, third = digits(written[follower[below[p]:below[p + 1]]])
            trees[p] |= {f"{level}.low": first.astype(np.uint8), f"{level}.high": (first >> 8).astype(np.uint8),
                         f"{level}.second": second, f"{level}.third": third,
                         f"{level}.counts": packed(amount[below[p]:below[p + 1]]), f"{level}.sizes": packed(sizes[cuts[p]:cuts[p + 1]])}
        cuts = below
    for p in full:
        yield p, trees.pop(p)


def build_model(docs: DataFrame, folder: str, order: int = ORDER, steps: int = STEPS) -> Model:
    """Count the runs of up to ``order`` words of all texts, and write the model to ``folder``.

    Counts are summed within each block of texts before they are dealt out.
    Shares follow in a second step, as they depend on how many runs of the
    whole corpus occurred once and twice.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = frequent_words(docs, parts)
    sent = shipped(spark, words)

    def count(batches):
        hasher, known = SpanHasher(), sent()
        for tokens, at, _ in _blocks(batches, hasher):
            for p, tree in block_trees(tokens, at, known, order):
                yield pa.RecordBatch.from_pydict({"part": [p], "tree": [squeezed(tree)]})

    def sum_up(p, trees, hot):
        arrays, names, counts, kinds, repeated = ModelPart.build(trees, order)
        place = np.searchsorted(names, hot)
        place[place == len(names)] = 0
        here = names[place] == hot
        own = counts[0][~np.isin(names, np.append(hot, START))]
        levels = [own, *counts[1:]]
        return pa.RecordBatch.from_pydict({
            "part": [p], "name": [ModelPart.write(arrays, folder, f"runs-{p:06d}")], "tokens": [int(own.sum())], "words": [len(own)],
            "once": [[int((c == 1).sum()) for c in levels]], "twice": [[int((c == 2).sum()) for c in levels]],
            "most": [[int(c.max(initial=0)) for c in counts]], "hot_counts": [np.where(here, counts[0][place], 0).tolist()],
            "hot_kinds": [np.where(here, kinds[place], 0).tolist()],
            "repeated": [squeezed({str(level): packed(c) for level, c in enumerate(repeated)})]})

    def write(batches):
        trees: dict[int, list] = {}
        for batch in batches:
            for p, tree in zip(*(c.to_pylist() for c in batch.columns)):
                trees.setdefault(p, []).append(tree)
        for p in sorted(trees):
            yield sum_up(p, [pickle.loads(t) for t in trees.pop(p)], sent().hot)

    counted = docs.select("doc_id", "text").mapInArrow(count, "part long, tree binary")
    files = materialize(spread(counted, "part").mapInArrow(
        write, "part long, name string, tokens long, words long, once array<long>, twice array<long>, most array<long>, "
               "hot_counts array<long>, hot_kinds array<long>, repeated binary"))
    found = files.drop("repeated", "hot_counts", "hot_kinds").collect()
    hot_counts, hot_kinds = np.zeros((2, len(words.hot)), np.int64)
    for r in files.select(F.posexplode(F.arrays_zip("hot_counts", "hot_kinds"))).groupBy("pos").agg(
            F.sum("col.hot_counts").alias("counts"), F.sum("col.hot_kinds").alias("kinds")).collect():
        hot_counts[r.pos], hot_kinds[r.pos] = r.counts, r.kinds
    hot_words = hot_counts[(words.hot != START) & (hot_counts > 0)]
    once, twice = ([sum(r[k][level] for r in found) + (int((hot_words == n).sum()) if level == 0 else 0) for level in range(order)]
                   for k, n in (("once", 1), ("twice", 2)))
    most = [max([r.most[level] for r in found] + (hot_counts.tolist() if level == 0 else []), default=0) for level in range(order)]
    smoothing = Smoothing([discount(*x) for x in zip(once, twice)], most, steps)

    def weigh(batches):
        hot = sent().hot
        for batch in batches:
            for p, name, data in zip(*(c.to_pylist() for c in batch.columns)):
                part = ModelPart.open(folder, [name], hot, hot_counts, hot_kinds)
                weights = smoothing.weights(part, [unpacked(unsqueezed(c)) for c in pickle.loads(data).values()])
                yield pa.RecordBatch.from_pydict({"part": [p], "names": [[name, ModelPart.write(weights, folder, f"shares-{p:06d}")]]})

    names = files.select("part", "name", "repeated").mapInArrow(weigh, "part long, names array<string>").collect()
    return Model(folder, {r.part: r.names for r in names}, words, (words.hot, hot_counts, hot_kinds),
                 sum(r.tokens for r in found) + int(hot_words.sum()), sum(r.words for r in found) + len(hot_words), smoothing)


def _blocks(batches, hasher):
    """Tokens of many texts together: (tokens, offsets, rows)."""
    held, size = [], 0
    for rows, data, offsets in text_chunks(batches):
        held.append((*tokens_of(data, offsets, hasher), rows))
        size += len(data)
        if size >= BLOCK_BYTES:
            block, held, size = _joined(held), [], 0
            yield block
    if held:
        yield _joined(held)


def _joined(held):
    tokens, ats, rows = zip(*held)
    shift = np.cumsum([0, *(len(t) for t in tokens)])
    at = np.concatenate([[0], *(a[1:] + s for a, s in zip(ats, shift))])
    return np.concatenate(tokens), at, pa.Table.from_batches(rows)


def text_scores(m: Model, tokens: np.ndarray, at: np.ndarray, order: int) -> list[np.ndarray]:
    """Of each text, how many tokens are known, and the logarithms of how likely it is word by word and by the model."""
    names, word = np.unique(tokens, return_inverse=True)
    wanted, stop = m.words.written(names), np.repeat(at[1:], np.diff(at))
    count, place = np.zeros(len(names)), np.full(len(names), -1)
    # By the number of words before: what a token keeps of its own there, and its share of what is given up.
    kept, given = np.zeros((order, len(tokens)), np.float32), np.ones((order, len(tokens)), np.float32)
    homes, split = m.words.homes(names), m.words.split(names, word)
    cuts, home = np.searchsorted(homes, np.arange(m.words.parts + 1)), homes[word]
    home[split] = homes[word[split + 1]]
    by_home = np.argsort(home << 32 | word)
    below = np.searchsorted(home[by_home], np.arange(m.words.parts + 1))
    hot = np.flatnonzero(np.isin(names, m.words.hot))
    for p, files in m.files.items():
        begin = by_home[below[p]:below[p + 1]]
        if not len(begin):
            continue
        part = ModelPart.open(m.folder, files, *m.hot)
        here = np.append(np.arange(cuts[p], cuts[p + 1]), hot)
        place[here] = part.words.find(names[here])
        known = here[place[here] >= 0]
        count[known] = part.counts[place[known]]
        node = place[word[begin]]
        for level in range(1, order):
            on = (node >= 0) & (begin + level < stop[begin])
            begin, node = begin[on], node[on]
            if not len(begin):
                break
            to = begin + level
            node, once, kept[level, to], given[level, to] = m.smoothing.follow(part, level, node, wanted[word[to]])
            # What occurred once went on in one way, which has all of the count but the discount.
            row = np.flatnonzero(once >= 0)
            to, row = to[row], once[row]
            for further in range(level + 1, order):
                to += 1
                on = to < stop[to - 1]
                to, row = to[on], row[on]
                given[further, to] = m.smoothing.less[further]
                same = part.rest[level - 1].at(row * (order - 1 - level) + further - level - 1) == wanted[word[to]]
                to, row = to[same], row[same]
                kept[further, to] = 1 - m.smoothing.less[further]
    count[hot] = m.hot[1][np.searchsorted(m.words.hot, names[hot])]
    if m.tokens:
        less = m.smoothing.less[0]
        alone = (np.maximum(count - less, 0) + less * m.kinds / (m.kinds + 1)) / m.tokens
    else:
        alone = np.ones(len(names))
    base = np.log10((count + 1) / (m.tokens + m.kinds + 1))
    likely = alone[word]
    for level in range(1, order):
        likely = kept[level] + given[level] * likely
    likely = np.log10(np.minimum(likely, 1))
    sums = []
    for x in ((count > 0)[word].astype(np.int64), base[word], likely):
        x[at[:-1]] = 0  # nothing is asked about the start
        sums.append(np.add.reduceat(x, at[:-1]))
    return sums


def score_texts(docs: DataFrame, may_learn: Column, order: int = ORDER, steps: int = STEPS) -> DataFrame:
    """How likely each whole text is, in powers of ten, by a model of the texts where ``may_learn`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that were learned), ``train_tokens``, ``base_score`` (words by themselves,
    each counted once more than it occurred) and ``score`` (each word given up
    to ``order - 1`` before it). Every run of words gives up a part of its
    count; what the runs after a context give up goes to all words as the
    context without its first word has them. These shares are rounded to
    ``steps`` steps; with 255, a share is off by less than 5 % in a corpus of
    a billion words. NULL and empty texts are an end only. Without anything to
    learn from, all scores are 0.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string").alias("text")
    model = shipped(spark, build_model(docs.where(may_learn).select("doc_id", text), work_path(spark, "ngrams"), order, steps))

    def run(batches):
        hasher, m = SpanHasher(), model()
        for tokens, at, rows in _blocks(batches, hasher):
            sums = text_scores(m, tokens, at, order)
            yield from pa.table([rows.column("doc_id"), pa.array(np.diff(at) - 1), pa.array(sums[0]),
                                 pa.array(np.full(len(at) - 1, m.tokens)), pa.array(sums[1]), pa.array(sums[2])],
                                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]).to_batches()

    return docs.select("doc_id", text).mapInArrow(
        run, typed(docs, "doc_id") + ", n_tokens long, n_known long, train_tokens long, base_score double, score double")
