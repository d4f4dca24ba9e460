SELECT * FROM live_event WHERE begin_date < DATE '2010-01-01'
