"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees."""

from bitsieve.llm.html_text.examples import labelled_by_landmarks, labelled_layouts
from bitsieve.llm.html_text.extraction import Forest, extract_main_text, fit_extractor

__all__ = [
    "Forest",
    "extract_main_text",
    "fit_extractor",
    "labelled_by_landmarks",
    "labelled_layouts",
]
