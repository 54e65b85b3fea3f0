import hashlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from meterqa.llm import tokenization as tok
from meterqa.llm.jobs import encode_documents

MODEL = tok.read_model(tok.default_model_path())
ENCODER = tok.PieceEncoder(MODEL)
TEXTS = st.text(alphabet="ab ▁\n\t\x00éÅ漢😀　①ﬁ.", max_size=30)


def mapped_model():
    """The test model with a compatibility character map and collapsed spaces."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(MODEL)
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    proto.normalizer_spec.ParseFromString(rules)
    proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.remove_extra_whitespaces = True
    proto.normalizer_spec.escape_whitespaces = True
    return proto.SerializeToString()


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_spans_tile_the_text(text):
    ids = ENCODER.encode([text])[0]
    starts, ends = ENCODER.spans(text, ids)
    data = text.encode()
    assert ids.tolist() == ENCODER.library.encode(text, add_bos=True, add_eos=True)
    covered = np.zeros(len(data), bool)
    for a, b in zip(starts, ends):
        covered[a:b] = True
    assert covered.all()
    for i, a, b in zip(ids, starts, ends):
        piece = ENCODER.library.id_to_piece(int(i))
        if b > a and not piece.startswith("<0x"):
            assert data[a:b].decode().replace(" ", "▁") in piece


def test_character_map_matches_the_library():
    encoder = tok.PieceEncoder(mapped_model())
    assert encoder.map

    @settings(max_examples=300, deadline=None)
    @given(TEXTS)
    def check(text):
        starts, ends = encoder.alignment(text)
        normal = sentencepiece.SentencePieceProcessor(model_proto=mapped_model()).normalize(text)
        assert len(starts) == len(normal.encode())
        assert (starts <= ends).all() and (np.diff(starts) >= 0).all()
        encoder.spans(text, encoder.encode([text])[0])

    check()


def piece_spans(library, text, ids):
    """Start and end byte of each id, found by laying the pieces one after another along the text."""
    at, spans = -1 if text else 0, []  # the library puts a space before the text
    for i in ids:
        piece = library.id_to_piece(i)
        width = 0 if library.is_control(i) else 1 if library.is_byte(i) else len(piece.replace("▁", " ").encode())
        spans.append((max(at, 0), max(at + width, 0)))
        at += width
    assert at == len(text.encode())
    return spans


def test_whole_table_round_trip(spark, odd):
    library = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    want = {}
    for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        text = hashlib.sha256(library.decode(ids).encode()).hexdigest()
        spans = np.array(piece_spans(library, r.text or "", ids), "<u4").tobytes()
        want[r.doc_id] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), text, hashlib.sha256(spans).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in encode_documents(spark, odd).collect()} == want


@pytest.mark.parametrize("rows", [[], [(1, None, 5), (1, "", 5), (None, "a b", 5), (2, "word " * 40000, 5)]])
def test_odd_rows(spark, rows):
    df = spark.createDataFrame(rows, "id long, text string, ids int")
    encoded = tok.encode_texts(df, "text", MODEL)
    back = tok.decode_ids(encoded.drop("text"), MODEL)
    assert sorted(r.decoded for r in back.collect()) == sorted((r[1] or "") for r in rows)
