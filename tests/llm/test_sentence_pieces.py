import random
import struct
from itertools import count, islice

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from innledger.llm import queries, sentence_pieces
from innledger.llm.viterbi import ViterbiSegmenter
from innledger.llm.workers import get_tokenizer_path
from tests.llm.support import make_documents, get_physical_plan, generate_text, table
from tests.support import tuples


@pytest.fixture(scope="module")
def model():
    return get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=str(model))


def enumerate_segmentations(text, scores):
    if not text:
        yield []
    for piece in scores:
        if text.startswith(piece):
            yield from (
                [piece, *rest]
                for rest in enumerate_segmentations(text[len(piece) :], scores)
            )


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_protobuf_field(field_number, value):
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def make_random_model(rng, model_type, *options):
    """Build a serialised model with random pieces. Scores are multiples of 1/8 so their sums are exact."""
    multi_char_pieces = {
        "".join(rng.choices("abc▁", k=rng.randint(2, 4))) for _ in range(40)
    }
    pieces = [("<unk>", 2), ("<s>", 3), ("</s>", 3)]
    pieces += [(piece, 1) for piece in [*"abc▁.", *sorted(multi_char_pieces)]]
    if "reserved" in options:
        pieces += [("<x>", 4), ("<x>>", 4)]
    if "bytes" in options:
        pieces += [(f"<0x{byte:02X}>", 6) for byte in range(256)]
    entries = (
        encode_protobuf_field(1, piece.encode())
        + encode_protobuf_field(2, -rng.randint(8, 99) / 8)
        + encode_protobuf_field(3, piece_type)
        for piece, piece_type in pieces
    )
    trainer_spec = (
        encode_protobuf_field(3, model_type)
        + encode_protobuf_field(24, "suffix" in options)
        + encode_protobuf_field(35, "bytes" in options)
    )
    normaliser_spec = encode_protobuf_field(
        3,
        encode_protobuf_field(3, "bare" not in options)
        + encode_protobuf_field(4, "squeeze" in options),
    )
    if "nfkc" in options:
        whitespace_options = dict(add_dummy_prefix=True, escape_whitespaces=True)
        nfkc_normaliser = SentencePieceNormalizer(
            rule_name="nmt_nfkc", **whitespace_options
        )
        normaliser_spec = nfkc_normaliser.serialized_model_proto()
    return b"".join(
        [
            *(encode_protobuf_field(1, entry) for entry in entries),
            encode_protobuf_field(2, trainer_spec),
            normaliser_spec,
        ]
    )


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "byte_pair"])
@pytest.mark.parametrize(
    "options",
    [
        "",
        "bytes",
        "reserved",
        "squeeze",
        "bare",
        "bare squeeze",
        "suffix",
        "nfkc bytes",
    ],
)
def test_model_variants_match_sentencepiece_library(model_type, options):
    fragments = [*"aabbcc  .é漢ａ\n", "<x>", "<x>>"]
    for rng in map(random.Random, range(5)):
        model = make_random_model(rng, model_type, *options.split())
        codec = sentence_pieces.SentencePieceCodec(model)
        library = SentencePieceProcessor(model_proto=model)
        for _ in range(100):
            text = "".join(rng.choices(fragments, k=rng.randint(0, 30)))
            ids = codec.encode(text)
            assert ids.tolist() == library.encode(text), text
            assert codec.decode(ids) == library.decode(ids.tolist()), text


def test_bpe_ids_match_sentencepiece_library(model, library):
    codec = sentence_pieces.SentencePieceCodec(model.read_bytes())
    rng = random.Random(1)
    fragments = [
        *"aeinrst-=*.0\n\t▁é漢😀\0",
        " ",
        "   ",
        "the",
        "tion",
        "<s>",
        "----",
        "international",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(1500)]
    for text in [
        *texts,
        *(char * length for char in " a-*" for length in (15, 16, 17, 33, 501)),
    ]:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text), text
        assert codec.decode(ids) == text.replace("▁", " ")


def test_unigram_segmentation_has_maximum_score():
    rng = random.Random(2)
    for _ in range(200):
        multi_char_pieces = (
            "".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(6)
        )
        pieces = {"a", "b", *multi_char_pieces}
        scores = {piece: -rng.uniform(1, 9) for piece in sorted(pieces)}
        text = "".join(rng.choices("ab", k=14))
        segmentation = list(ViterbiSegmenter(scores, byte_pair=False).pieces(text))
        best_score = max(
            sum(map(scores.get, path)) for path in enumerate_segmentations(text, scores)
        )
        assert "".join(segmentation) == text and sum(
            map(scores.get, segmentation)
        ) == pytest.approx(best_score)


@pytest.mark.parametrize("byte_pair", [False, True])
def test_emits_pieces_incrementally_from_unbounded_stream(byte_pair):
    read_counter = count()
    char_stream = ("abc"[position % 3] for position in read_counter)
    segmenter = ViterbiSegmenter(
        {"a": -3, "b": -3, "c": -3, "ab": -1, "bc": -2}, byte_pair
    )
    assert list(islice(segmenter.pieces(char_stream), 200)) == ["ab", "c"] * 100
    assert next(read_counter) < 310


def test_encode_decode_round_trip(spark, model, library):
    texts = [
        None,
        "",
        " ",
        "a▁b",
        generate_text(1, 50_000),
        generate_text(2, 5_000).replace(" ", ""),
        "twice",
    ]
    rows = [*enumerate(texts), (6, "twice"), (None, "no id")]
    encoded_df = sentence_pieces.encode(
        make_documents(spark, rows, clashing=["ids"]), model
    )
    assert get_physical_plan(encoded_df).count("ArrowEvalPython") == 1
    encoded_rows = tuples(encoded_df, "text", "ids", "lossless")
    assert len(encoded_rows) == len(rows)
    for text, ids, lossless in encoded_rows:
        assert ids == library.encode(text or "") and lossless == (text != "a▁b")
    ids_df = table(
        spark, "original string, ids array<int>", [row[:2] for row in encoded_rows]
    )
    for original, text in tuples(
        sentence_pieces.decode(ids_df, model), "original", "text"
    ):
        assert text == (original or "").replace("▁", " ")


def test_decodes_null_control_and_out_of_range_ids(spark, model, library):
    word_ids = library.encode("word")
    id_lists = [None, [1, *word_ids, 2], [*word_ids, None, 10**6]]
    ids_df = table(spark, "n int, ids array<int>", enumerate(id_lists))
    decoded_rows = tuples(sentence_pieces.decode(ids_df, model), "n", "text")
    assert decoded_rows == [(0, ""), (1, "word"), (2, "word ⁇  ⁇ ")]


def test_encodes_all_sample_documents_losslessly(spark, model, sample_folder):
    lossless = (
        queries.encoded_documents(spark, sample_folder)
        .toArrow()["lossless"]
        .to_pylist()
    )
    assert (
        lossless
        == [True] * queries.read_table(spark, sample_folder, "documents").count()
    )
    assert sentence_pieces.encode(make_documents(spark, []), model).collect() == []
