SELECT * FROM backlog
