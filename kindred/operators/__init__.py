"""DataFrame-to-DataFrame operators on ratings: rows of `user_id`, `item_id` and `rating`."""
