"""Preparation of text corpora for model training.

Each module holds one operator on DataFrames of documents or web pages;
:mod:`tradeflow.llm.queries` applies them to the landed tables.
"""
