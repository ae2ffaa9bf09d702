"""Decode binary file content to text, choosing the decoder by file extension."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefolio.operators.inference import apply_model
from storefolio.sources.pdf import pdf_text
from storefolio.sources.xlsx import xlsx_text

Decoders = Mapping[str, Callable[[bytes], str]]

DEFAULT_DECODERS: Decoders = {"pdf": pdf_text, "xlsx": xlsx_text}


def decode_files(files: DataFrame, decoders: Decoders | None = None) -> DataFrame:
    """Replace ``content`` with ``text`` and ``decode_error``, exactly one of which is null.

    ``decoders`` extends or overrides the defaults and is keyed by the lower-case extension of ``full_name``.
    """
    decoders_by_extension = {**DEFAULT_DECODERS, **(decoders or {})}

    def decode(extension: str, content: bytes) -> str:
        if extension not in decoders_by_extension:
            raise ValueError(f"no decoder for .{extension} files")
        text = decoders_by_extension[extension](content)
        if not text.strip():
            raise ValueError("the file holds no text")
        return text

    extension = F.lower(F.substring_index("full_name", ".", -1))
    decoded = apply_model(files, lambda: decode, "string", extension, "content")
    return decoded.withColumnsRenamed(
        {"model_output": "text", "model_error": "decode_error"}
    ).drop("content")
