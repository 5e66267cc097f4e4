"""Customer value analytics on Spark: from raw invoice lines to scored and tiered customers."""

from patronage.session import build_session
from patronage.settings import RunSettings

__all__ = ["RunSettings", "build_session"]
