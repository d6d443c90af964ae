SELECT name, stock, purchased + allocated + donated + consumed + demanded AS booked,
    stock - booked AS adjustment
FROM stored_ledger
WHERE adjustment <> 0
