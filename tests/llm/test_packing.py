"""Token ids compared with the tokenizer that the vocabulary belongs to."""

from __future__ import annotations

import os

from postpulse.llm.packing import WordTokenizer


def test_added_tokens():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    # Made-up texts with the string of an added token.
    texts = ["a <|endoftext|> b", "<|endoftext|>", "", "two  <|endoftext|>b\n\n<|endoftext|><|endoftext|>",
             "plain  ", "x <|endoftext| >"]
    expected = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    found = WordTokenizer(folder)([t.encode() for t in texts])
    assert [ids.tolist() for ids in found] == [
        expected.encode(t, add_special_tokens=False).ids for t in texts]
