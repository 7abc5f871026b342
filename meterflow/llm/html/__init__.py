"""Main-text extraction from web pages using a recurrent block labeller."""

from meterflow.llm.html.extraction import extract_main_text, train_labeller

__all__ = ["extract_main_text", "train_labeller"]
