SELECT item_id, dropout_rate, all_dropout_rate FROM dropouts
