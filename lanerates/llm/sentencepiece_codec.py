"""SentencePiece encoding of a corpus with a merge-type (BPE) model, and decoding.

Running the merges of a long word costs more than once per character.  Instead,
the encoder keeps for every prefix of a word the last token of that prefix's
encoding.  It is unique: of the vocabulary's pieces that end there (found by an
Aho-Corasick automaton), only one may follow the last token of what lies before
it.  Whether two tokens may stand side by side depends on them alone and is
remembered.  The ids are then read off backwards from the word's end.

No piece reaches across the start of a space run, so words are encoded one by
one and frequent ones are remembered.  The results equal the library's.

Defined cases: a null or empty text has only the end id and decodes to an empty
text; repeated rows are encoded like any other; an empty table gives an empty
result; other columns of the documents are not read.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanerates.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Distinct words, and token pairs, that a Python worker remembers; beyond them it starts anew.
CACHED_WORDS = 800_000
CACHED_PAIRS = 500_000
#: Words that stay remembered between tasks; a larger memory is given back, as the worker may serve other jobs next.
KEPT_WORDS = 200_000
BATCH_BYTES = 4 << 20


class PieceEncoder:
    """Encodes and decodes texts as the library does with a merge-type model file."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces \
                or not rules.add_dummy_prefix or not rules.escape_whitespaces or not model.trainer_spec.byte_fallback:
            raise ValueError(f"{path} is not a merge-type model that keeps its text as it is and falls back to bytes")
        normal = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == 1}
        self.end_id = self.library.eos_id()
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.pieces = {i: piece for piece, (i, _) in normal.items()}
        self.scores = {piece: score for piece, (_, score) in normal.items()}
        #: Ids of pieces made of spaces alone, by length.
        self.spaces = {len(piece): i for piece, (i, _) in normal.items() if piece.strip(SPACE) == ""}
        self.automaton = ahocorasick.Automaton()
        for piece, (i, _) in normal.items():
            if SPACE in piece[1:] and len(piece) not in self.spaces:
                raise ValueError(f"piece {piece!r} reaches over a space")
            if len(piece) == 1 or SPACE not in piece[1:]:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        lines = "\n" not in "".join(normal)
        self.segments = re.compile(r" *[^ \n]+| +|\n" if lines else r" *[^ ]+| +").findall
        self.kind = np.dtype(np.uint16 if len(model.pieces) <= 1 << 16 else np.uint32)
        self.words: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text by the merges themselves: best score first, then leftmost."""
        parts, score = list(text), self.scores.get
        while len(parts) > 1:
            best, at = max((score(parts[k] + parts[k + 1], float("-inf")), -k) for k in range(len(parts) - 1))
            if best == float("-inf"):
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _may_follow(self, pair: int) -> bool:
        """Whether two tokens' joint text is encoded as just them.

        ``pair`` is the left token plus one (0: nothing before) times 65,536, plus the right token.
        """
        left, right = divmod(pair, 1 << 16)
        texts = [self.pieces[left - 1], self.pieces[right]] if left else [self.pieces[right]]
        known = self.pairs[pair] = self._merged("".join(texts)) == texts
        return known

    def _prefixes(self, word: str) -> list[int]:
        """Ids of a word in which only the first character may be a space."""
        size = len(word)
        last, length, known = [0] * (size + 1), [1] * (size + 1), self.pairs.get
        done = 0
        for end, (token, n) in self.automaton.iter(word):
            if end >= done:  # else this prefix has its last token
                pair = last[end + 1 - n] << 16 | token
                if known(pair) or known(pair) is None and self._may_follow(pair):
                    done = end + 1
                    last[done], length[done] = token + 1, n
        ids, at = [], size
        while at:
            if last[at]:
                ids.append(last[at] - 1)
            else:  # a character without a piece stands as its bytes
                ids += [self.byte_ids[b] for b in reversed(word[at - 1].encode())]
            at -= length[at]
        ids.reverse()
        return ids

    def _space_run(self, count: int) -> list[int]:
        """Ids of ``count`` spaces: their pieces all score alike, so the leftmost pair merges first."""
        runs: list[int] = []
        for _ in range(count):
            runs.append(1)
            while len(runs) > 1 and runs[-2] + runs[-1] in self.spaces:
                runs[-2:] = [runs[-2] + runs[-1]]
        return [self.spaces[n] for n in runs]

    def _segment(self, segment: str) -> list[int]:
        word = segment.lstrip(" ")
        spaces = len(segment) - len(word)
        if not word:
            return self._space_run(spaces)
        ids = self._prefixes(SPACE + word if spaces else word)
        if spaces > 1:
            if ids[0] == self.spaces[1]:
                return self._space_run(spaces) + ids[1:]
            return self._space_run(spaces - 1) + ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, without an end id."""
        if not text:
            return np.zeros(0, self.kind)
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        if len(self.pairs) > CACHED_PAIRS:
            self.pairs.clear()
        segments, words = self.segments(" " + text.replace(SPACE, " ")), self.words
        for new in set(segments).difference(words):
            words[new] = np.array(self._segment(new), self.kind).tobytes()
        return np.frombuffer(b"".join(map(words.__getitem__, segments)), self.kind)

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a model file, loaded once."""
    return PieceEncoder(path)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(documents: DataFrame, model: str) -> DataFrame:
    """Each document's ``ids`` with the end id, and the text ``decoded`` from them."""
    kinds = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(model)
        for batch in batches:
            doc_ids, ids, decoded, size = [], [], [], 0
            for k, (doc_id, text) in enumerate(zip(batch["doc_id"], batch["text"])):
                doc_ids.append(doc_id.as_py())
                ids.append(np.append(codec.encode(text.as_py()), codec.kind.type(codec.end_id)))
                decoded.append(codec.decode(ids[-1]))
                size += 4 * len(ids[-1]) + len(decoded[-1])
                if size >= BATCH_BYTES or k + 1 == len(batch):
                    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
                    yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), lists, pa.array(decoded, pa.string())], schema=kinds)
                    doc_ids, ids, decoded, size = [], [], [], 0
        if len(codec.words) > KEPT_WORDS:
            codec.words.clear()

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def digests() -> list[Column]:
    """Length and digests of encoded documents (ids, decoded)."""
    return [F.size("ids").cast("long").alias("n_tokens"),
            F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
            F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256")]


def encoding_digests(documents: DataFrame, model: str) -> DataFrame:
    """Length and digests of each document's ids and of the text they decode to."""
    return encode_documents(documents, model).select("doc_id", *digests())


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document of the documents table."""
    return encoding_digests(read_table(spark, folder, "documents"), default_model())
