SELECT line_id, item_id, properties, tags FROM delivered_items
