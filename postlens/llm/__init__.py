"""Preparation of text corpora for language-model training: filtering, de-duplication, mixing.

Nothing else in the library imports this package.
"""

from postlens.session import ship_with_tasks

# Executors get these functions inside the task closures, so they need no install.
ship_with_tasks(__name__)
