SELECT * FROM repeated
