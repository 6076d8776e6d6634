import os
import random

import pytest
import tiktoken

from starloom.llm.byte_pairs import decode_ids, encode_texts, read_ranks, split_pattern
from starloom.llm.jobs import RANKS_PATTERN


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_file):
    ranks = {token: rank for rank, token in enumerate(read_ranks(ranks_file))}
    return tiktoken.Encoding("expected", pat_str=RANKS_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _texts():
    random.seed(3)
    letters = "ab  \n\r\t'strelvmd1234éß中文🙂!?._-\x00\x1c\x85 ​́\U0001f600\U0001e910\U00032000"
    return [
        None, "", " ", "\n\n  \n", "Hello world", "Hello world", "it's we'll THEY'RE", "x" * 50_000, " " * 3_000 + "a",
        "<|endoftext|> is plain text", "日本語のテキスト", "١٢٣ ½ Ⅷ",
        *["".join(random.choices(letters, k=random.randint(1, 60))) for _ in range(300)],
    ]


def test_ids_equal_the_librarys_and_decode_to_the_text(spark, ranks_file, library):
    texts = _texts()
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "n int, text string, decoded string")
    encoded = encode_texts(rows, ranks_file, RANKS_PATTERN)
    found = {r["n"]: r for r in decode_ids(encoded, ranks_file, bytes_col="bytes").collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert list(memoryview(bytes(found[i]["ids"])).cast("I")) == library.encode_ordinary(text or ""), repr(text)
        assert bytes(found[i]["bytes"]) == (text or "").encode()
        assert found[i]["decoded"] == "kept"


def test_no_rows(spark, ranks_file):
    rows = spark.createDataFrame([], "text string")
    assert decode_ids(encode_texts(rows, ranks_file, RANKS_PATTERN), ranks_file).collect() == []


def test_pattern_spells_out_classes():
    spelled = split_pattern(r"[^\s\p{L}]+|\p{N}", 0x7F)
    assert spelled == (
        r"[^\U00000009-\U0000000d\U00000020-\U00000020\U00000041-\U0000005a\U00000061-\U0000007a]+|[\U00000030-\U00000039]"
    )


def test_ranks_with_gaps_are_refused(tmp_path):
    file = tmp_path / "ranks"
    file.write_bytes(b"YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError):
        read_ranks(str(file))
