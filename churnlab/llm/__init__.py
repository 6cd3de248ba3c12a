"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over a table of documents or pages. Texts are
read whole, a null text counts as an empty one, and only the columns named in
a call are touched, so further columns of any name pass by untouched.
"""
