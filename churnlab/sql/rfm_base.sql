SELECT * FROM rfm_base -- uses chain
