-- uses: shown_senders
SELECT handles.*, shown_sender FROM handles JOIN shown_senders ON uncanonicalized_id IS NOT DISTINCT FROM address
