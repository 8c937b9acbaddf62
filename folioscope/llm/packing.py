"""Packing of tokenised examples into training sequences.

Examples are placed under three limits at once: tokens, segments and
loss-bearing tokens of a sequence. One sequence is filled at a time; the next
example is the one whose demands have the largest dot product with the room
left, each measured in shares of its limit. When no whole example fits, one is
cut to fill the sequence, so that sequences end up without padding.

Each task packs the documents it reads, a block at a time: no text or token
moves between machines, and memory is bounded by the block.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm.common import read_documents


@dataclass(frozen=True)
class Limits:
    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096


def _bytes_of_letters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, for the characters from U+0100 on.
    """
    itself = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in itself]
    return {chr(b): b for b in itself} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Token ids from a ``tokenizers`` file of byte pairs with word ends.

    Such a tokenizer drops white space and treats a word alike wherever it
    stands, so each word's ids are worked out once and remembered, up to
    ``remember`` words. The file's own normalizer and split pattern prepare
    new words; their byte pairs are merged in bulk with a table of the same
    vocabulary, in which a zero byte marks the end of a word. Words with
    characters that the two libraries class differently (letters added to
    Unicode lately) are left to the tokenizer itself.
    """

    END = "\x00"

    def __init__(self, path: str, remember: int = 800_000):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        parts = json.loads(self.whole.to_str())
        suffix = parts["model"]["end_of_word_suffix"]
        self.pieces = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special = [t["content"] for t in parts["added_tokens"]]
        byte = _bytes_of_letters()
        ranks, self.ends = {}, np.zeros(self.whole.get_vocab_size(), bool)
        for token, i in parts["model"]["vocab"].items():
            if token not in self.special:
                self.ends[i] = token.endswith(suffix)
                ranks[bytes(byte[c] for c in token.removesuffix(suffix)) + b"\0" * bool(self.ends[i])] = i
        self.merge = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known: dict[str, bytes] = {}
        self.remember = remember
        self.agreed: dict[str, bool] = {}  # by character

    def ids(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit integers."""
        if any(c in text for c in "\x00\x1c\x1d\x1e\x1f") or any(t in text for t in self.special):
            # Special tokens may hold anything; the last four characters separate words in Python only.
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = text.split()
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > self.remember:
                self.known.clear()
                found = [None] * len(words)
            self._learn(list({w for w, ids in zip(words, found, strict=True) if ids is None}))
            found = map(self.known.__getitem__, words)
        return b"".join(found)

    def _agrees(self, c: str) -> bool:
        """Whether both libraries take ``c`` alike: as a letter, a digit or another sign."""
        if c not in self.agreed:
            probe = f"a{c}a -{c}"
            self.agreed[c] = len(self.pieces(probe)) == len(self.whole.pre_tokenizer.pre_tokenize_str(probe))
        return self.agreed[c]

    def _learn(self, words: list[str]) -> None:
        normal = self.whole.normalizer.normalize_str(" ".join(words)).split(" ")
        odd = {c for c in set("".join(normal)) if not c.isascii() and not self._agrees(c)}
        if odd:
            left_out = [odd.intersection(n) for n in normal]
            for word, out in zip(words, left_out, strict=True):
                if out:
                    self.known[word] = np.array(self.whole.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
            words = [w for w, out in zip(words, left_out) if not out]
            normal = [n for n, out in zip(normal, left_out) if not out]
        if not words:
            return
        pieces = [self.pieces(w) for w in normal]
        line = self.END.join([p for of_word in pieces for p in of_word] + [""])
        ids = np.array(self.merge(line), "<u4")
        last = np.flatnonzero(self.ends[ids])[np.cumsum([len(p) for p in pieces]) - 1] + 1
        raw, at = ids.tobytes(), 0
        for word, end in zip(words, (4 * last).tolist(), strict=True):
            self.known[word] = raw[at:end]
            at = end


def pack(tokens: np.ndarray, no_loss: np.ndarray, limits: Limits, last: bool) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of ``(example, start, length)`` pieces holding every token of the examples once.

    The first ``no_loss`` tokens of an example bear no loss (a prompt). With
    ``last`` false, examples for a sequence that could not be filled are left
    over: the caller packs them again with those to come. With ``last`` true,
    that final sequence is cut into lengths that are powers of two, which need
    no padding.

    Examples with as many tokens left, and as many of them without loss, are
    alike: a step weighs each such kind once, however many examples it has.
    """
    start = np.zeros(len(tokens), np.int64)
    kinds, kind_of, sizes = np.unique(np.column_stack((tokens, np.minimum(no_loss, tokens))), axis=0,
                                      return_inverse=True, return_counts=True)
    left, free = kinds[:, 0].astype(np.int64), kinds[:, 1].astype(np.int64)
    members = [m.tolist() for m in np.split(np.argsort(kind_of.ravel(), kind="stable"), np.cumsum(sizes))[:-1]]
    number = {(int(a), int(b)): k for k, (a, b) in enumerate(kinds)}
    waiting = np.where(left > 0, sizes, 0)
    while waiting.any():
        room, segments, loss = limits.tokens, limits.segments, limits.loss_tokens
        sequence: list[tuple[int, int, int]] = []
        while room and segments and waiting.any():
            need = np.minimum(left, limits.tokens)
            bearing = np.maximum(0, need - free)
            fits = (waiting > 0) & (need <= room) & (bearing <= loss)
            score = (need * (room / limits.tokens ** 2) + segments / limits.segments ** 2
                     + bearing * (loss / limits.loss_tokens ** 2))
            if fits.any():
                k = int(np.where(fits, score, -1).argmax())
                take = int(need[k])
            else:
                most = np.where(waiting > 0, np.minimum(np.minimum(left, room), free + loss), 0)
                k = int(most.argmax())
                take = int(most[k])
                if not take:
                    break
            i = members[k].pop()
            waiting[k] -= 1
            sequence.append((i, int(start[i]), take))
            start[i] += take
            loss -= max(0, take - int(free[k]))
            room, segments = room - take, segments - 1
            rest = int(left[k]) - take, max(0, int(free[k]) - take)
            if rest[0]:
                if rest not in number:
                    number[rest] = len(members)
                    members.append([])
                    left, free, waiting = np.append(left, rest[0]), np.append(free, rest[1]), np.append(waiting, 0)
                members[number[rest]].append(i)
                waiting[number[rest]] += 1
        if room and not waiting.any():
            if last:
                yield from _powers_of_two(sequence)
            return
        yield sequence


def _powers_of_two(sequence: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    sequence = sequence[::-1]
    total = sum(length for *_, length in sequence)
    while total:
        room, out = 1 << (total.bit_length() - 1), []
        total -= room
        while room:
            i, start, length = sequence.pop()
            take = min(length, room)
            out.append((i, start, take))
            room -= take
            if take < length:
                sequence.append((i, start + take, length - take))
        yield out


PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, prompt_tokens long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(),
                   block_tokens: int = 2_000_000, block_examples: int = 100_000, prompt: str | None = None) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into training sequences.

    Returns a row per piece: the document, the piece's ``start`` among the
    document's tokens, its ``length`` and ``ids`` (little-endian 32-bit), the
    document's ``doc_tokens`` with the closing ``end_id``, and where the piece
    lies: ``sequence_id`` and ``offset``. A null or empty text is the closing
    token alone. Repeated rows are packed once each. ``block_tokens`` and
    ``block_examples`` bound what a task holds at a time.

    ``prompt`` names a column with the text that ``text`` answers. Its tokens
    come first and bear no loss: those before ``prompt_tokens`` in a document.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer)
        number = TaskContext.get().partitionId() << 40
        held: list[tuple[int, bytes, int, int, int]] = []  # document, ids still to place, tokens placed, in all, of the prompt

        def placed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal number, held
            sizes = np.array([len(ids) // 4 for _, ids, *_ in held], np.int64)
            no_loss = np.array([max(0, asked - before) for *_, before, _, asked in held], np.int64)
            done, rows = np.zeros(len(held), np.int64), []
            for sequence in pack(sizes, no_loss, limits, last):
                offset = 0
                for i, start, length in sequence:
                    doc, ids, placed_before, total, asked = held[i]
                    rows.append((doc, placed_before + start, length, ids[4 * start:4 * (start + length)], total, number, offset, asked))
                    offset += length
                    done[i] += length
                number += 1
            held = [(doc, ids[4 * n:], before + n, total, asked)
                    for (doc, ids, before, total, asked), n in zip(held, done.tolist(), strict=True) if 4 * n < len(ids)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows), (
                        pa.int64(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4))],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "prompt_tokens"])

        waiting = 0
        for batch in batches:
            for doc, asked, text in zip(batch.column("doc_id").to_pylist(), batch.column("prompt"), batch.column("text"), strict=True):
                first = words.ids(asked.as_py() or "")
                ids = first + words.ids(text.as_py() or "") + end
                held.append((doc, ids, 0, len(ids) // 4, len(first) // 4))
                waiting += len(ids) // 4
                if waiting >= block_tokens or len(held) >= block_examples:
                    yield from placed(False)
                    waiting = sum(len(h[1]) // 4 for h in held)
        yield from placed(True)

    asked = F.lit(None).cast("string") if prompt is None else F.col(prompt)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), asked.alias("prompt"), "text").mapInArrow(run, PIECES)


def pack_training_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens; one row per piece.

    Columns: ``doc_id``, ``start``, ``length``, ``ids_crc32`` (of the piece's
    ids as little-endian 32-bit integers), ``doc_tokens``, ``sequence_id``,
    ``offset``. ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR.
    """
    return packed_report(read_documents(spark, data_dir), tokenizer_dir)


def packed_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of ``packed_sequences`` with a checksum in place of their ids."""
    return packed_sequences(docs, tokenizer_dir).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``pack_documents`` with the library's tokenizer, found in ``tokenizer_dir`` or TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(docs, os.path.join(folder, "word_bpe_49k.json"), end_id=2)
