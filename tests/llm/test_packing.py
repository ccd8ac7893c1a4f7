"""Every token in exactly one place, with the ids that the tokenizer gives."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartlens.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sample_rows():
    from string import ascii_lowercase

    rng = random.Random(11)
    word = lambda: "".join(rng.choices(ascii_lowercase + "éü", k=rng.randrange(1, 9)))
    odd = ["don't", "'s,", "...", "A.", "é", "́x", "ΣαΣ", "İI", "<|endoftext|>", "x\ty", "\x85", "a b", "m².", "12,5", "$$$", "", "IT'S.", "\U0001f600,"]
    rows = [(i, " ".join(rng.choice(odd) if rng.random() < 0.1 else word().title() + rng.choice(["", ",", ".", "\n"]) for _ in range(rng.choice([3, 50, 500, 2500]))))
            for i in range(150)]
    return rows + [(200, None), (201, ""), (202, " \n "), (203, "word " * 60_000)]


def test_ids_of_split_letters_and_long_words():
    """Letters that normalising takes apart, with signs after them; and two long words whose polynomial hashes are equal."""
    from tokenizers import Tokenizer

    texts = ["হয়, হয়", "ज़्यादा! बड़ा.", "क़लम,", "שׁ, שׁ."]
    thue_morse = ["".join("ab"[(bin(i).count("1") + k) % 2] for i in range(4096)) for k in (0, 1)]
    texts += [" ".join(thue_morse)]
    tokenizer = Tokenizer.from_file(FILE)
    got = [list(np.frombuffer(ids, "<u4")) for ids in packing.WordTokenizer(FILE).encode(pa.array(texts))]
    assert got == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_round_trip_and_little_padding(documents):
    from tokenizers import Tokenizer

    rows = sample_rows()
    pieces = packing.pack_documents(documents(rows, 4).withColumn("left", F.lit(1)), FILE).collect()
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(FILE), defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.input_ids, "<u4")
        assert len(ids) == p.length
        by_doc[p.doc_id].append((p.start, list(ids), p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc_id, text in rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        got = sorted(by_doc[doc_id])
        assert [x for _, ids, _ in got for x in ids] == want and {t for *_, t in got} == {len(want)}
        assert [s for s, *_ in got] == [sum(len(i) for _, i, _ in got[:k]) for k in range(len(got))]
    for places in by_sequence.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0 and sum(places[-1]) <= 4096
    used = sum(p.length for p in pieces)
    assert used / (4096 * len(by_sequence)) > 0.97


@pytest.mark.parametrize("most_open", [1, 3, None])
def test_packer_places_each_piece_once(most_open):
    rng, packer, out = random.Random(1), packing.Packer(100, most_open), []
    sizes = [rng.randrange(1, 100) for _ in range(500)]
    for i, size in enumerate(sizes):
        if full := packer.place(size, i):
            out.append(full)
        assert most_open is None or len(packer.windows) <= most_open
    out += [w[2] for w in packer.windows]
    assert sorted(i for w in out for _, i in w) == list(range(500))
    assert all(sum(sizes[i] for _, i in w) <= 100 for w in out)


def test_empty_table_and_repeated_ids(documents):
    docs = documents([(None, "a"), (1, "b"), (1, "b")])
    assert packing.pack_documents(docs.where("false"), FILE).count() == 0
    assert packing.pack_documents(docs, FILE).agg(F.sum("length")).first()[0] == 6
