SELECT * FROM features -- uses chain
