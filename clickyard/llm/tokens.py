"""Token ids of documents, and their texts again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickyard.llm.bpe import ByteBpe, Encoder
from clickyard.llm.tables import map_texts


def encode(docs: DataFrame, tokenizer: str, text: str = "text", decoded: bool = False,
           keep: list[str] | None = None) -> DataFrame:
    """Add ``ids``: the text's token ids as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers``
    library, read on the driver.  ``decoded`` adds the text that the ids give
    back.  ``keep`` names the columns to return (all by default; columns of the
    added names are replaced).  A null text counts as empty and has no ids;
    repeated rows are encoded each.  No row moves between tasks.
    """
    bpe = ByteBpe(tokenizer)

    def make():
        encoder = Encoder(bpe)

        def work(texts):
            ids = list(encoder.batches(texts))
            made = [[x.tobytes() for x in ids]]
            return [*made, [encoder.decode(x) for x in ids]] if decoded else made
        return work

    added = "ids binary, decoded string" if decoded else "ids binary"
    return map_texts(docs, text, docs.columns if keep is None else keep, added, make)
