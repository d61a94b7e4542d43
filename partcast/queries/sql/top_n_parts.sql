SELECT * FROM draw WHERE pick_order <= 11
