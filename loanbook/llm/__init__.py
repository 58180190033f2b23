"""Preparation of text corpora for language-model training: chat logs, quality, tokens, duplicates."""
