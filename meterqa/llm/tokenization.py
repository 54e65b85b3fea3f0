"""SentencePiece encoding that knows which bytes of the text each piece stands for, and decoding.

A text is normalised by the model's compiled character map: at each position
the longest mapped prefix is replaced, everything else is copied. Every
normalised byte remembers the original bytes it came from, so the pieces,
which tile the normalised text, project to byte spans of the original.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from meterqa.llm.batches import TextColumns, add_text_columns

SPACE_SYMBOL_BYTES = 3

DIGESTS = [StructField("n_tokens", LongType())] + [StructField(f"{name}_sha256", StringType()) for name in ("ids", "decoded", "spans")]


class PieceEncoder:
    """Encodes texts with begin and end ids, and finds the span of each id."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.spec = proto.normalizer_spec
        self.unknown = self.library.unk_id()
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        widths = {kinds.CONTROL: 0, kinds.BYTE: 1}
        self.widths = np.array([widths.get(p.type, len(p.piece.encode())) for p in proto.pieces], np.int64)
        rules = sentencepiece.SentencePieceNormalizer(model_proto=model).Decompile() if self.spec.precompiled_charsmap else []
        self.map = dict(rules)
        self.longest = max(map(len, self.map), default=0)
        firsts = "".join(sorted({source[0] for source in self.map}))
        self.mapped = re.compile(f"[{re.escape(firsts)}]") if firsts else None

    def _replacements(self, text: str) -> Iterator[tuple[int, int, str]]:
        """(start, end, replacement) of the longest mapped prefix at each position, left to right."""
        done = 0
        for match in self.mapped.finditer(text) if self.mapped else ():
            at = match.start()
            if at < done:
                continue
            for end in range(min(len(text), at + self.longest), at, -1):
                if text[at:end] in self.map:
                    yield at, end, self.map[text[at:end]]
                    done = end
                    break

    def normalise(self, text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The normalised text, spaces not yet escaped, and the original byte range behind each byte."""
        parts: list[bytes] = []
        starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        done = at = 0
        for start, end, new in [*self._replacements(text), (len(text), len(text), "")]:
            same, source, target = text[done:start].encode(), len(text[start:end].encode()), new.encode()
            parts += [same, target]
            starts += [np.arange(at, at + len(same)), np.full(len(target), at + len(same))]
            ends += [starts[-2] + 1, starts[-1] + source]
            at += len(same) + source
            done = end
        return b"".join(parts), np.concatenate(starts), np.concatenate(ends)

    def alignment(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Original start and end of every byte of the text that the pieces tile."""
        normal, starts, ends = self.normalise(text)
        space = np.frombuffer(normal, np.uint8) == 0x20
        if self.spec.remove_extra_whitespaces:
            inner = np.flatnonzero(~space)
            keep = ~space | ~np.concatenate([[True], space[:-1]])[: len(space)]
            if len(inner):
                keep[inner[-1] + 1 :] = False
            starts, ends, space = starts[keep], ends[keep], space[keep]
        widths = np.where(space, SPACE_SYMBOL_BYTES if self.spec.escape_whitespaces else 1, 1)
        starts, ends = np.repeat(starts, widths), np.repeat(ends, widths)
        if self.spec.add_dummy_prefix and len(starts):
            first = np.full(SPACE_SYMBOL_BYTES if self.spec.escape_whitespaces else 1, starts[0])
            starts, ends = np.concatenate([first, starts]), np.concatenate([first, ends])
        return starts, ends

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.library.encode_as_numpy(text, add_bos=True, add_eos=True) for text in texts]

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte in ``text`` of every id; begin and end ids have empty spans."""
        widths = self.widths[ids]
        if (ids == self.unknown).any():  # an unknown piece is as long as what it stands for
            widths[1:-1] = [len(piece.encode()) for piece in self.library.encode_as_pieces(text)]
        starts, ends = self.alignment(text)
        after = np.cumsum(widths)
        if after[-1] != len(starts):
            raise ValueError("the pieces do not tile the normalised text")
        begin = np.append(starts, len(text.encode()))[after - widths]
        end = np.where(widths > 0, np.append(ends, 0)[after - 1], begin)
        return begin.astype(np.int32), end.astype(np.int32)


def read_model(path: str) -> bytes:
    """A model file, read where the job starts; tasks get its bytes."""
    with open(path, "rb") as file:
        return file.read()


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *arrays])))


def _digests(library: sentencepiece.SentencePieceProcessor, ids: list[np.ndarray], spans: list[tuple[np.ndarray, np.ndarray]]) -> list[pa.Array]:
    """The ``DIGESTS`` of each list of ids and its spans."""
    texts = library.decode([v.tolist() for v in ids], num_threads=1)
    return [
        pa.array(map(len, ids), pa.int64()),
        pa.array([hashlib.sha256(v.astype("<u4").tobytes()).hexdigest() for v in ids], pa.string()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string()),
        pa.array([hashlib.sha256(np.column_stack(s).astype("<u4").tobytes()).hexdigest() for s in spans], pa.string()),
    ]


def encode_texts(df: DataFrame, text: str, model: bytes, digests: bool = False, drop: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``ids``, ``starts`` and ``ends``: each id with its byte span in the text.

    Ids are those of the sentencepiece library, with begin and end ids. A null
    text is encoded as an empty one. With ``digests``, the ids are also decoded
    again, which adds ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers), ``decoded_sha256`` (of the decoded text in
    UTF-8) and ``spans_sha256`` (of each id's start and end in turn, as such
    integers), for comparing runs without moving texts. Input columns of these
    names are replaced, those in ``drop`` left out.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)

    def start() -> TextColumns:
        encoder = PieceEncoder(sent.value)

        def compute(values: list[bytes]) -> list[pa.Array]:
            texts = [v.decode() for v in values]
            ids = encoder.encode(texts)
            spans = [encoder.spans(t, i) for t, i in zip(texts, ids)]
            columns = [_lists(ids), _lists([s for s, _ in spans]), _lists([e for _, e in spans])]
            return columns + (_digests(encoder.library, ids, spans) if digests else [])

        return compute

    fields = [StructField(name, ArrayType(IntegerType())) for name in ("ids", "starts", "ends")]
    return add_text_columns(df, text, fields + (DIGESTS if digests else []), start, drop)


def decode_ids(df: DataFrame, model: bytes) -> DataFrame:
    """Adds ``decoded``, the text of ``ids``; null ids are none. An input column of this name is replaced."""
    sent = df.sparkSession.sparkContext.broadcast(model)
    source = df.drop("decoded")
    place, names = source.columns.index("ids"), [*source.columns, "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=sent.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lengths = pc.fill_null(pc.list_value_length(part.column(place)), 0).to_numpy(zero_copy_only=False)
                ids = np.split(part.column(place).flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths)[:-1])
                texts = library.decode([v.tolist() for v in ids], num_threads=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names)

    return source.mapInArrow(run, StructType([*source.schema.fields, StructField("decoded", StringType())]))
