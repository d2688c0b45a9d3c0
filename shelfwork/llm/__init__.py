"""Text corpus preprocessing for language model training."""

from shelfwork.session import register_pickle_by_value

register_pickle_by_value(__name__)
