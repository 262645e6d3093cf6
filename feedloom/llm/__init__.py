"""Preparing text, chats, pages and vectors as training data for language models.

Each module holds one operator with a general DataFrame interface; ``queries`` applies them
to a folder of tables. Nothing outside this package imports it.
"""

from feedloom.functions.workers import ship_by_value

ship_by_value(__name__)
