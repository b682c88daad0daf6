"""Token counts of whole documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linkedcare.llm.texts import map_texts
from linkedcare.llm.token_pieces import encoder
from linkedcare.sources.tables import read_table


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and whether the count exceeds ``limit``.

    Counts equal those of encoding the whole text at once. Null and empty texts have 0 bytes and tokens;
    repeated rows and null ids each keep their row.
    """
    def make():
        encode = encoder(tokenizer_file, len).encode

        def compute(texts: list) -> dict:
            counts = [sum(v) // 4 for v in encode(texts)]
            return {"n_bytes": [len(t.encode("utf-8", "surrogatepass")) if t else 0 for t in texts],
                    "n_tokens": counts, "over_limit": [n > limit for n in counts]}
        return compute

    return map_texts(docs, text_col, [id_col], "n_bytes long, n_tokens long, over_limit boolean", make)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE token counts of ``documents``; texts of more than 512 tokens are marked."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, tables_dir, "documents"), path, 512)
