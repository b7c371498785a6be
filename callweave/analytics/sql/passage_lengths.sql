-- All passage lengths of each speaker type, in ascending order.
SELECT speakertypename, list_sort(list(length(componenttext))) AS lengths
FROM transcript_component
JOIN (SELECT DISTINCT transcriptcomponentid, speakertypename FROM component_person) USING (transcriptcomponentid)
WHERE componenttext IS NOT NULL AND speakertypename IS NOT NULL
GROUP BY ALL
