"""Operators that prepare a text corpus for training a language model. See README.md in this directory."""
