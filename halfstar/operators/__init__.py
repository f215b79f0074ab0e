"""DataFrame-to-DataFrame operators.

Unless documented otherwise, `ratings` has the columns `user_id`, `item_id` and `rating` and has
been filtered by `cleaning.filter_valid_ratings`; `pairs` has non-null `user_id` and `item_id`.
Duplicate rows are counted once per occurrence.
"""
