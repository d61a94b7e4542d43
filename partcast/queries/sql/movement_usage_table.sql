SELECT * FROM usages
