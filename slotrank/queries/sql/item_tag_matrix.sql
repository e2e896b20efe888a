SELECT item_id, tag, occurrences FROM tag_entries
