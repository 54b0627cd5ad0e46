SELECT * FROM archived
