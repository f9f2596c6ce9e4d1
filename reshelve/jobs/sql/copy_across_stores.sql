SELECT * FROM sale_docs
