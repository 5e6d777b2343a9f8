SELECT * FROM billing ANTI JOIN visits USING (visit_id)
