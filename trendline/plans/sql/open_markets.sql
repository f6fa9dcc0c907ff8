-- Markets whose status is exactly 'open'.
SELECT * FROM market WHERE status = 'open'
