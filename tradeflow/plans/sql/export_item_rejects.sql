SELECT * FROM item_rejects
