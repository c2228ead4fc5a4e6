"""Language identification by character language models, with calibrated rejection."""

from bitsieve.llm.language.identify import (
    UNDETERMINED,
    LanguageIdentifier,
    fit_languages,
    identify_languages,
)

__all__ = ["UNDETERMINED", "LanguageIdentifier", "fit_languages", "identify_languages"]
