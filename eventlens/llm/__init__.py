"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and column names; each module's last function
applies it to the tables of a folder. Nothing else in the library
imports this subpackage.
"""
